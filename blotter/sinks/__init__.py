"""Writers for tables and the saved text reports."""
