"""The listener-event JSON schema and the decoding of log lines.

Lines are decoded with ``from_json`` and a fixed schema that names only the
fields the profiler reads, so the parser skips everything else (class paths,
RDD infos, call stacks).  A line is valid when it is one JSON object, which is
checked apart from decoding because the decoder is lenient.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX = "SparkListener"

# The five listener events the time breakdown is built from.
APPLICATION_START = "SparkListenerApplicationStart"
APPLICATION_END = "SparkListenerApplicationEnd"
EXECUTOR_ADDED = "SparkListenerExecutorAdded"
STAGE_COMPLETED = "SparkListenerStageCompleted"
TASK_END = "SparkListenerTaskEnd"
# Most lines end a task, so that name is looked for first.
ROUTED_EVENTS = (TASK_END, STAGE_COMPLETED, EXECUTOR_ADDED, APPLICATION_START, APPLICATION_END)

LOG_START = "SparkListenerLogStart"
EXECUTOR_REMOVED = "SparkListenerExecutorRemoved"
JOB_START = "SparkListenerJobStart"
JOB_END = "SparkListenerJobEnd"
ENVIRONMENT_UPDATE = "SparkListenerEnvironmentUpdate"
STAGE_SUBMITTED = "SparkListenerStageSubmitted"
TASK_START = "SparkListenerTaskStart"

CORRUPT_FIELD = "_corrupt_line"

_L = T.LongType()
_S = T.StringType()
_B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


ACCUMULABLE = _struct(("Name", _S), ("Update", _S))

STAGE_INFO = _struct(
    ("Stage ID", _L),
    ("Stage Attempt ID", _L),
    ("Stage Name", _S),
    ("Submission Time", _L),
    ("Completion Time", _L),
    ("Failure Reason", _S),
)

TASK_INFO = _struct(
    ("Task ID", _L),
    ("Executor ID", _S),
    ("Launch Time", _L),
    ("Finish Time", _L),
    ("Getting Result Time", _L),
    ("Failed", _B),
    ("Killed", _B),
    ("Speculative", _B),
    ("Accumulables", T.ArrayType(ACCUMULABLE)),
)

TASK_METRICS = _struct(
    ("Executor Deserialize Time", _L),
    ("Executor Run Time", _L),
    ("Result Serialization Time", _L),
    ("JVM GC Time", _L),
    ("Shuffle Read Metrics", _struct(("Fetch Wait Time", _L))),
    ("Shuffle Write Metrics", _struct(("Shuffle Write Time", _L))),
)

EVENT_SCHEMA = _struct(
    ("Event", _S),
    ("Timestamp", _L),
    ("Executor ID", _S),
    ("Stage ID", _L),
    ("Stage Attempt ID", _L),
    ("Stage Info", STAGE_INFO),
    ("Task End Reason", _struct(("Reason", _S))),
    ("Task Info", TASK_INFO),
    ("Task Metrics", TASK_METRICS),
    (CORRUPT_FIELD, _S),
)


# Fields that only some tables need, decoded apart from the events above.
EXECUTOR_SCHEMA = "Event string, Timestamp long, `Executor ID` string, `Executor Info` struct<`Total Cores`: int, Host: string>"
JOB_SCHEMA = "Event string, `Job ID` long, `Submission Time` long, `Completion Time` long, `Stage IDs` array<long>"
PARENTS_SCHEMA = "Event string, `Stage Info` struct<`Stage ID`: long, `Stage Attempt ID`: int, `Parent IDs`: array<long>>"
SETTINGS_SCHEMA = "Event string, `Spark Properties` map<string, string>"
MEMORY_SCHEMA = """Event string, `Task Info` struct<`Executor ID`: string, `Launch Time`: long, `Finish Time`: long>,
    `Task Metrics` struct<`Peak Execution Memory`: long>"""
# What any event says about time and about the job, stage or task that starts or ends with it.
TIMES = ("Timestamp", "Submission Time", "Completion Time", "Launch Time", "Finish Time")
_TIMES = ", ".join(f"`{t}`: long" for t in TIMES)
PROGRESS_SCHEMA = f"""struct<Event: string, {_TIMES}, `Job ID`: long,
    `Stage Info`: struct<{_TIMES}, `Stage ID`: long, `Stage Attempt ID`: int, `Stage Name`: string>,
    `Task Info`: struct<{_TIMES}, `Task ID`: long, Failed: boolean>,
    `Task End Reason`: struct<Reason: string, `Class Name`: string>>"""
TASK_SCHEMA = """Event string, `Stage ID` long, `Stage Attempt ID` int,
    `Task Info` struct<`Task ID`: long, Host: string, Failed: boolean, Killed: boolean>,
    `Task Metrics` struct<`Executor Run Time`: long,
        `Shuffle Read Metrics`: struct<`Remote Bytes Read`: long, `Local Bytes Read`: long, `Total Records Read`: long, `Fetch Wait Time`: long>,
        `Shuffle Write Metrics`: struct<`Shuffle Bytes Written`: long, `Shuffle Records Written`: long, `Shuffle Write Time`: long>>"""


def decode(line: Column, schema: T.StructType | str = EVENT_SCHEMA) -> Column:
    """Decode a line into an event struct, by default the fixed one (fields null when absent)."""
    return F.from_json(line, schema, {"columnNameOfCorruptRecord": CORRUPT_FIELD})


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_enclosed(line: Column, schema: T.StructType | str = EVENT_SCHEMA) -> Column:
    """Decode a line as a member of an object, see :func:`is_valid_json_object`; :func:`if_valid` reads it."""
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    outer = T.StructType([T.StructField("members", T.MapType(_S, fields)), T.StructField(CORRUPT_FIELD, _S)])
    text = F.concat(F.lit('{"members":{"line":'), line, F.lit(',"end":{}}}'))
    return F.from_json(text, outer, {"columnNameOfCorruptRecord": CORRUPT_FIELD, **STRICT})


def if_valid(enclosed: Column, line: Column, schema: T.StructType | str = EVENT_SCHEMA) -> Column:
    """The decoded line where it is valid, else null, mostly from the one parse behind ``enclosed``.

    That parse doesn't tell a broken line from a field of another type, so
    lines with either are checked and decoded apart.
    """
    members = enclosed["members"]
    whole = (F.size(members) == 2) & members["end"].isNotNull()
    return F.when(enclosed[CORRUPT_FIELD].isNull(), F.when(whole, members["line"])).otherwise(
        F.when(is_valid_json_object(line), decode(line, schema))
    )


def is_valid_json_object(line: Column) -> Column:
    """True when ``line`` is one JSON object and nothing else.

    Spark's parser stops after the first value, so two events glued together or
    text after an event would pass.  The line is therefore parsed as a member of
    an object that has one more member after it: what follows the first value
    either breaks that object or changes its members.  No field is kept.
    """
    outer = F.from_json(F.concat(F.lit('{"line":'), line, F.lit(',"end":{}}')), "map<string, struct<none: string>>", STRICT)
    return F.coalesce((F.size(outer) == 2) & outer["line"].isNotNull() & outer["end"].isNotNull(), F.lit(False))


def mentions_any(line: Column, events: tuple[str, ...]) -> Column:
    """Cheap substring prefilter applied before decoding.

    A line whose Event is X contains the text X, so this never drops a line
    the exact test on the parsed Event would keep.
    """
    cond = None
    for ev in events:
        c = line.contains(ev)
        cond = c if cond is None else (cond | c)
    return cond


def fingerprint(line: Column) -> list[Column]:
    """Two independent 64-bit hashes of a line, used together as its identity.

    Identical lines count once.  Deduplicating on a 128-bit fingerprint of the
    text instead of the text itself keeps multi-KB lines out of the shuffle.
    """
    return [
        F.xxhash64(line).alias("fp1"),
        F.xxhash64(F.lit("wallclock"), line).alias("fp2"),
    ]
