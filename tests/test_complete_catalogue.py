"""The catalogue completed from the logs, against a plain Python version.

The logs of the data folder are joined by some that are made up for the test.
"""

import json
import os
import re
from collections import Counter, defaultdict

import eventlog as E

from wallclock.plans import jobs
from wallclock.plans.profile import Profile

OWN = {
    "/own/eventlog_v2_rolled/events_1_rolled": [E.executor_added(1, "1"), E.executor_added(2, "2"), E.stage_completed(0, "a at A:1", 1, 2)],
    "/own/eventlog_v2_rolled/events_2_rolled": [E.stage_completed(1, "b at B:1", 3, 4), E.stage_completed(2, "b at B:1", 3, 4)],
    "/own/plain.lz4": [E.stage_completed(0, "a at A:1", 1, 2), E.stage_completed(3, "a at A:1", 1, 2)],
    "/other/plain.lz4": [E.stage_completed(0, "nobody's at C:1", 1, 2)],
    "/own/known": [E.executor_added(1, "1"), E.stage_completed(3, "a at A:1", 1, 2)],
}
RULES = [("tie-b", "a at A", None, "x"), ("tie-a", "a at A", None, "y"), ("tie-a", "a at A", None, "y"), ("by-stage", "a at A", 3, "z"), ("most", "b at B", None, "w")]


def test_complete_run_catalog(spark, data_root, tmp_path):
    given = Profile.from_folder(spark, os.path.join(data_root, "sf0.01"))
    own = spark.createDataFrame([(path, line) for path, lines in OWN.items() for line in lines], "log_path string, line string")
    runs = spark.createDataFrame([("known", None, 7, "/own/known"), ("no log", None, None, "/own/none")], given.runs.schema)
    rules = given.phase_rules.union(spark.createDataFrame(RULES, given.phase_rules.schema))
    profile = Profile(given.event_lines.union(own), given.runs.union(runs), rules)

    lines = defaultdict(set)
    for r in profile.event_lines.collect():
        lines[r.log_path].add(r.line)
    inside = lambda file, path: file == path or file.startswith(path + "/")
    want = {(r.run_id, r.path): [r.algo, r.nodes, True] for r in profile.runs.collect()}
    registered = [path for _, path in want]
    for file in lines:
        if not any(inside(file, path) for path in registered):
            rolled = re.search("(.*/eventlog_v2_([^/]+))/[^/]*$", file)
            name = re.sub(r"\.(lz4|zstd)$", "", re.sub(r"\.inprogress$", "", file.split("/")[-1]))
            want[(rolled[2], rolled[1]) if rolled else (name, file)] = [None, None, False]
    rules = {tuple(r) for r in rules.select("algo", "call_site", "stage_id").collect()}
    for (_, path), row in want.items():
        hosts, stages = set(), {}
        for line in (line for file in lines if inside(file, path) for line in lines[file]):
            try:
                event = json.loads(line)
            except ValueError:
                continue
            if event["Event"] == "SparkListenerExecutorAdded":
                hosts.add(event["Executor Info"]["Host"])
            elif event["Event"] == "SparkListenerStageCompleted" and event["Stage Info"].get("Completion Time"):
                stages[event["Stage Info"]["Stage ID"]] = event["Stage Info"]["Stage Name"].split(":")[0]
        matched = Counter(algo for stage, site in stages.items() for algo in {a for a, s, only in rules if s == site and only in (None, stage)})
        row[0] = row[0] or min(matched, key=lambda a: (-matched[a], a), default=None)
        row[1] = row[1] if row[1] is not None else len(hosts) or None

    found = jobs.write_complete_run_catalog(profile, str(tmp_path)).collect()
    assert {(r.run_id, r.path): [r.algo, r.nodes, r.registered] for r in found} == want and len(found) == len(want)
    assert all(any(inside(file, r.path) for r in found) for file in lines)
    assert want[("rolled", "/own/eventlog_v2_rolled")] == ["most", 1, False]
    assert want[("plain", "/own/plain.lz4")] == ["tie-a", None, False] and want[("known", "/own/known")][1] == 7
