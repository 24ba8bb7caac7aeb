"""Shared pieces of the equivalent SQL (DuckDB dialect) that the plans' tests run
over the same tables, registered as views under their table names.

Times are handled as epoch seconds so the SQL does not depend on a time zone.
"""

# Events of request_events whose time lies in years 1 to 9999, as (ip, e).
VALID_REQUEST_EVENTS = """
  SELECT ip, epochSeconds AS e FROM request_events
  WHERE epochSeconds BETWEEN -62135596800 AND 253402300799"""

# Log records decoded as strict JSON objects: "ip" and "action" must be JSON
# strings and "epochSeconds" a JSON integer, else null; names are case-sensitive.
DECODED_EVENT_LOG = """
  SELECT *,
    CASE WHEN json_type(j, '$.ip') = 'VARCHAR' THEN j ->> '$.ip' END AS ip,
    CASE WHEN json_type(j, '$.action') = 'VARCHAR' THEN j ->> '$.action' END AS action,
    CASE WHEN json_type(j, '$.epochSeconds') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(j ->> '$.epochSeconds' AS BIGINT) END AS epochSeconds
  FROM (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN CAST(txt AS JSON) END AS j
    FROM (SELECT *, TRY(decode(value)) AS txt FROM event_log) AS raw
  ) AS parsed"""


def spec_windows(events_cte: str) -> str:
    """Every (ip, e, s) with s a 10-second window start (slide 1 s) covering e."""
    return f"SELECT ip, e, e - k AS s FROM {events_cte}, range(10) AS r(k)"


def spec_detections(events_cte: str) -> str:
    """(ip, s, n): windows of 10 s sliding by 1 s with more than 20 events."""
    return (
        f"SELECT ip, s, count(*) AS n FROM ({spec_windows(events_cte)}) AS w "
        "GROUP BY ip, s HAVING count(*) > 20"
    )
