import pytest
from pyspark.sql import functions as F
from tessera.sources.payloads import DETAILS_SCHEMA, is_valid, last_wins_map, parse_json
from tessera.sources.tables import output_path


def test_crew_map_last_wins_exact_job(spark):
    # Made-up crew list with a repeated job and a near-miss job name.
    body = ('{"id": 1, "credits": {"crew": [{"job": "Director", "name": "A"}, {"job": "Art Director", "name": "B"},'
            ' {"job": "Director", "name": "C"}]}}')
    df = spark.createDataFrame([(body,), ('{"id": 2, "cred',)], "body string")
    df = df.withColumn("d", parse_json("body", DETAILS_SCHEMA))
    rows = df.select(is_valid("d", "body").alias("ok"),
                     F.to_json(last_wins_map(F.col("d")["credits"]["crew"], "job", "name")).alias("m")).collect()
    assert rows[0]["ok"] and rows[0]["m"] == '{"Director":"C","Art Director":"B"}'
    assert not rows[1]["ok"]
