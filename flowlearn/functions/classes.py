"""The fixed class dictionaries and label expressions.

Traffic classes of the 115-statistic captures, by code.  Names are matched
exactly: case, blanks and look-alike characters make a name unknown.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class names of the 115-statistic captures, in code order 0 to 5 ("scaner" is spelled so in the data).
CLASS_NAMES = ("ack", "benign_traffic", "scaner", "syn", "udp", "udpplain")
NUM_CLASSES = len(CLASS_NAMES)

# Class code of benign traffic; every other class is an attack for binary models.
BENIGN_CODE = 1

# Header names of the ten statistics of the named-column traffic table, in header order.
BOT_FEATURES = (
    "pkt_seq",
    "dur_stddev",
    "conn_in_src",
    "dur_min",
    "state_no",
    "dur_mean",
    "conn_in_dst",
    "drop_rate",
    "send_rate",
    "dur_max",
)

# Class names of the named-column traffic table, in code order 0 to 4.
BOT_CLASS_NAMES = ("DDoS", "DoS", "Normal", "Reconnaissance", "Theft")


def label_code(name: Column, names: tuple[str, ...] = CLASS_NAMES) -> Column:
    """Exact class name to its integer code; null for null or unknown names."""
    expr = None
    for code, n in enumerate(names):
        expr = F.when(name == F.lit(n), F.lit(code)) if expr is None else expr.when(name == F.lit(n), F.lit(code))
    return expr.otherwise(F.lit(None).cast("int"))


def class_name(code: Column, names: tuple[str, ...] = CLASS_NAMES) -> Column:
    """Integer code back to its class name; null outside the dictionary."""
    expr = None
    for c, n in enumerate(names):
        expr = F.when(code == F.lit(c), F.lit(n)) if expr is None else expr.when(code == F.lit(c), F.lit(n))
    return expr.otherwise(F.lit(None).cast("string"))


def is_class_name(name: Column, names: tuple[str, ...] = CLASS_NAMES) -> Column:
    """True when the text is exactly one of the class names (false for null)."""
    return F.coalesce(name.isin(*names), F.lit(False))
