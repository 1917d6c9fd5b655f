"""SQL building blocks shared by the reference queries (DuckDB dialect)."""


def norm(v: str) -> str:
    """DuckDB spelling of the text normalisation applied to column ``v``."""
    return (
        "replace(array_to_string(list_transform(string_split(trim(regexp_replace("
        f"replace({v}, '\"', ''), '\\s+', ' ', 'g')), ' '), "
        "lambda w: upper(w[1:1]) || lower(w[2:])), ' '), 'Of ', 'of ')"
    )


def hour2(ts: str) -> str:
    """DuckDB spelling of the two-digit hour of ``ts``."""
    return f"lpad(CAST(hour({ts}) AS VARCHAR), 2, '0')"
