"""Named analyses.

Each function takes a session and the folder holding the tables and
returns the result DataFrame without collecting it.  Where plain SQL can
state the result, the module also holds that SQL (DuckDB dialect, over
views named after the tables) as a constant next to the function; the
test suite runs both and compares them.
"""
