"""Builders of small, made-up Spark event log lines for tests."""

import json


def app_start(ts, app_id="app-1", name="job"):
    return json.dumps({"Event": "SparkListenerApplicationStart", "App Name": name, "App ID": app_id,
                       "Timestamp": ts, "User": "tester"})


def app_end(ts):
    return json.dumps({"Event": "SparkListenerApplicationEnd", "Timestamp": ts})


def environment(properties):
    return json.dumps({"Event": "SparkListenerEnvironmentUpdate", "JVM Information": {}, "Spark Properties": properties})


def stage_submitted(stage_id, name, submit, attempt=0):
    return json.dumps({"Event": "SparkListenerStageSubmitted", "Stage Info": {
        "Stage ID": stage_id, "Stage Attempt ID": attempt, "Stage Name": name, "Submission Time": submit}})


def task_start(stage_id, task_id, launch):
    return json.dumps({"Event": "SparkListenerTaskStart", "Stage ID": stage_id, "Task Info": {"Task ID": task_id, "Launch Time": launch, "Finish Time": 0}})


def executor_added(ts, executor_id):
    return json.dumps({"Event": "SparkListenerExecutorAdded", "Timestamp": ts, "Executor ID": executor_id,
                       "Executor Info": {"Host": "h", "Total Cores": 4}})


def executor_removed(ts, executor_id):
    return json.dumps({"Event": "SparkListenerExecutorRemoved", "Timestamp": ts, "Executor ID": executor_id, "Removed Reason": "idle"})


def job_start(job_id, submit, stage_ids):
    return json.dumps({"Event": "SparkListenerJobStart", "Job ID": job_id, "Submission Time": submit, "Stage IDs": stage_ids})


def job_end(job_id, complete):
    return json.dumps({"Event": "SparkListenerJobEnd", "Job ID": job_id, "Completion Time": complete, "Job Result": {"Result": "JobSucceeded"}})


def stage_completed(stage_id, name, submit, complete, attempt=0, failure=None, parents=()):
    info = {"Stage ID": stage_id, "Stage Attempt ID": attempt, "Stage Name": name, "Number of Tasks": 1,
            "Details": "line one\nline two", "Submission Time": submit, "Completion Time": complete, "Parent IDs": list(parents)}
    if failure:
        info["Failure Reason"] = failure
    return json.dumps({"Event": "SparkListenerStageCompleted", "Stage Info": info})


def task_end(stage_id, task_id, executor_id, launch, finish, *, attempt=0, deser=0, run=0, result_ser=0,
             gc=0, fetch_wait=0, shuffle_write_ns=0, getting_result=0, failed=False, killed=False,
             accumulables=(), reason="Success", memory=0):
    return json.dumps({
        "Event": "SparkListenerTaskEnd", "Stage ID": stage_id, "Stage Attempt ID": attempt,
        "Task Type": "ResultTask", "Task End Reason": {"Reason": reason},
        "Task Info": {"Task ID": task_id, "Index": task_id, "Attempt": 0, "Executor ID": executor_id,
                      "Host": "h", "Launch Time": launch, "Finish Time": finish,
                      "Getting Result Time": getting_result, "Failed": failed, "Killed": killed,
                      "Speculative": False, "Accumulables": list(accumulables)},
        "Task Metrics": {"Executor Deserialize Time": deser, "Executor Run Time": run,
                         "Result Serialization Time": result_ser, "JVM GC Time": gc, "Peak Execution Memory": memory,
                         "Shuffle Read Metrics": {"Fetch Wait Time": fetch_wait},
                         "Shuffle Write Metrics": {"Shuffle Write Time": shuffle_write_ns}},
    })
