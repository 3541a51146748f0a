"""Shared views and expressions for the DuckDB reference queries."""

AS_OF = "DATE '2023-04-21'"
MEASURES = ("mcp", "clearedvolume", "pb", "sb")
INPUTS = (*MEASURES, "diff_sb_pb")
IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in MEASURES)


def expand_template(template: str, names, separator: str = ", ") -> str:
    """Format ``template`` with each name and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def nan_to_null_sql(expr: str) -> str:
    """Return SQL that replaces NaN with null.

    Uses a string comparison because DuckDB may optimize away ``isnan`` on a Parquet column.
    """
    return f"(CASE WHEN {expr}::VARCHAR NOT LIKE '%nan' THEN {expr} END)"


def day(date_expr: str) -> str:
    """Return SQL that parses a dd-MM-yyyy string to a midnight timestamp, or null if invalid."""
    is_valid_format = rf"regexp_full_match({date_expr}, '\d\d-\d\d-\d\d\d\d')"
    return (
        f"(CASE WHEN {is_valid_format} THEN try_strptime({date_expr}, '%d-%m-%Y') END)"
    )


def slot(date_expr: str, time_block_expr: str) -> str:
    """Return SQL that parses a date and time block to a slot timestamp, or null if invalid."""
    start_text = f"split_part({time_block_expr}, '-', 1)"
    is_valid_format = (
        rf"regexp_full_match({start_text}, '([01]\d|2[0-3]):(00|15|30|45)')"
    )
    start_time = f"try_cast({start_text} || ':00' AS TIME)"
    return (
        f"(CASE WHEN {is_valid_format} THEN {day(date_expr)}::DATE + {start_time} END)"
    )


def direction_sql(dam_price: str, rtm_price: str) -> str:
    """Return SQL for the direction: 1 if day-ahead is higher, 0 if real-time is higher, else -1."""
    return f"(CASE WHEN {dam_price} > {rtm_price} THEN 1 WHEN {dam_price} < {rtm_price} THEN 0 ELSE -1 END)"


CURRENT_PRICES = f"""
SELECT zone_id, market, slot_ts, row_id, {expand_template(nan_to_null_sql("{0}") + " AS {0}", MEASURES)}
FROM market_history
QUALIFY row_number() OVER (PARTITION BY zone_id, market, slot_ts ORDER BY row_id DESC) = 1
"""

SERIES_ROWS = (
    f"SELECT *, pb - sb AS diff_sb_pb FROM ({CURRENT_PRICES}) WHERE {IS_COMPLETE}"
)
