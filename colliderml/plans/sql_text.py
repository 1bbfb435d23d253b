"""Shared fragments for the DuckDB SQL that states what a report returns.

The SQL serves as an independent statement of each report's result: the test
suite runs it over the same Parquet tables and compares.
"""

from colliderml.functions import FEATURES

FLOAT32_MAX_TEXT = "3.4028234663852886e38"

# Current row of each event: the delivery with the greatest ingested_at.
CURRENT_ROWS = (
    "SELECT * FROM collisions "
    "QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) = 1"
)

# A current row is valid when its label is 0 or 1 and every feature is finite within float range.
VALID_PREDICATE = "label IN (0, 1) AND " + " AND ".join(
    f"({f} IS NOT NULL AND NOT isnan({f}) AND abs({f}) <= {FLOAT32_MAX_TEXT})" for f in FEATURES
)


def keyed_uniform_sql(salt: str, key: str = "event_id") -> str:
    """u(salt, key) in DuckDB: first 8 hex digits of md5('salt:key') over 2^32."""
    return f"(('0x' || substr(md5('{salt}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"


VALID_CURRENT = f"SELECT * FROM ({CURRENT_ROWS}) WHERE {VALID_PREDICATE}"
