"""The live job's batch folding, called directly with static micro-batches."""

from __future__ import annotations

import datetime as dt
import json

from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topupflow.session import new_work_dir
from topupflow.sinks.serving import ServingStores
from topupflow.sinks.store import KeyedStore
from tests.test_golden import dimension

T0 = dt.datetime(2024, 2, 1, 1, 0, tzinfo=dt.timezone.utc)


def _order(province="100"):
    return json.dumps({"serviceName": "payNotifyReq", "bussinessRst": "0000",
                       "provinceCode": province, "chargefee": "100"})


def _recharge(province="100"):
    return json.dumps({"serviceName": "sendRechargeReq", "retMsg": "成功",
                       "provinceCode": province, "chargefee": "50"}, ensure_ascii=False)


def test_each_partition_of_a_single_file_version_has_its_own_task(spark):
    store = KeyedStore(spark, new_work_dir(spark, "tasks"), ["key"], T.StructType.fromDDL("key bigint, task bigint"))
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "bigint")
    store.write(spark.range(0, 8, 1, 4).select(F.col("id").alias("key"), task("id").alias("task")), 1)
    found = store.read()
    assert found.count() == 8 and found.select("task").distinct().count() == 4
    assert len(found.inputFiles()) == 1
