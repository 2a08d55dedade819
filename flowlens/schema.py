"""Column layout of a network-connection record.

A capture line carries 42 comma-separated fields: a duration, three categorical
fields (protocol, service, connection flag), 37 further numeric features and the
analyst's class name.  The typed record table stores the same fields by name,
next to ids and times added at capture.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 38 numeric features in model order: the raw line without its positions
# 1-3 (the categorical fields) and 41 (the class name).
NUMERIC_FEATURES: tuple[str, ...] = (
    "duration", "src_bytes", "dst_bytes",
    "land", "wrong_fragment", "urgent", "hot", "num_failed_logins", "logged_in",
    "num_compromised", "root_shell", "su_attempted", "num_root", "num_file_creations",
    "num_shells", "num_access_files", "num_outbound_cmds", "is_host_login", "is_guest_login",
    "count", "srv_count",
    "serror_rate", "srv_serror_rate", "rerror_rate", "srv_rerror_rate", "same_srv_rate",
    "diff_srv_rate", "srv_diff_host_rate",
    "dst_host_count", "dst_host_srv_count",
    "dst_host_same_srv_rate", "dst_host_diff_srv_rate", "dst_host_same_src_port_rate",
    "dst_host_srv_diff_host_rate", "dst_host_serror_rate", "dst_host_srv_serror_rate",
    "dst_host_rerror_rate", "dst_host_srv_rerror_rate",
)

# The categorical fields, in line order.
CATEGORICAL_FEATURES: tuple[str, ...] = ("protocol_type", "service", "flag")

LABEL = "label"

# The 41 features in raw-line order: duration, the categorical fields, then the rest.
MIXED_FEATURES: tuple[str, ...] = (
    NUMERIC_FEATURES[0], *CATEGORICAL_FEATURES, *NUMERIC_FEATURES[1:]
)

# All 42 fields of a capture line, by position.
LINE_FIELDS: tuple[str, ...] = (*MIXED_FEATURES, LABEL)

# Positions of the numeric fields within a capture line: 0 and 4-40.
NUMERIC_POSITIONS: tuple[int, ...] = tuple(LINE_FIELDS.index(c) for c in NUMERIC_FEATURES)

# The class name that marks normal traffic.  Its binary target is 1.0.
NORMAL_LABEL = "normal."

RECORD_ID = "conn_id"
LINE_ID = "line_id"

# Schema of the raw capture-line table.
LINE_TABLE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def _field_type(name: str) -> T.DataType:
    return T.StringType() if name in CATEGORICAL_FEATURES or name == LABEL else T.DoubleType()


# Schema of a typed capture line: its id, then the 42 fields by name.
TYPED_LINE_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType())]
    + [T.StructField(name, _field_type(name)) for name in LINE_FIELDS]
)

# Schema of the typed connection-record table.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("conn_id", T.LongType()),
        T.StructField("sensor_id", T.IntegerType()),
        T.StructField("src_addr", T.StringType()),
        T.StructField("dst_addr", T.StringType()),
        T.StructField("start_ts", T.TimestampType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
    + [T.StructField(name, _field_type(name)) for name in LINE_FIELDS]
)

assert len(NUMERIC_FEATURES) == 38 and len(MIXED_FEATURES) == 41 and len(LINE_FIELDS) == 42
