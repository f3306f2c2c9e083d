from pathlib import Path

import pytest
from pyspark.sql import functions as F

from millrace.llm import plans
from millrace.llm.documents import identity, restore_input_columns, stash_input_columns
from millrace.llm.staging import passing_tables
from tests.test_plan_shapes import get_physical_plan


def test_result_column_overwrites_only_the_matching_input_column(spark):
    input_df = spark.createDataFrame(
        [("old", "own", "also own")], "KEPT string, work string, result string"
    )
    result_df = restore_input_columns(
        stash_input_columns(input_df, F.array(F.lit(1)).alias("work")),
        {"kept": F.col("work")[0], "new": F.lit(2)},
    )
    assert result_df.first().asDict() == {
        "KEPT": 1,
        "work": "own",
        "result": "also own",
        "new": 2,
    }


@pytest.mark.parametrize("doc_id", [7, None])
def test_identity_is_unique_for_distinct_texts_with_same_doc_id(spark, doc_id):
    text = F.sha2(F.col("id").cast("string"), 256)
    docs_df = spark.range(300_000).select(
        F.lit(doc_id).cast("long").alias("doc_id"), text.alias("text")
    )
    assert docs_df.select(*identity()).distinct().count() == 300_000


def test_temporary_tables_are_deleted_on_exit_and_leave_spark_conf_unchanged(spark):
    original_conf = spark.conf.getAll
    with passing_tables(spark) as stage:
        staged_file = Path(
            stage(spark.range(3), "numbers").inputFiles()[0].removeprefix("file://")
        )
        assert staged_file.exists() and staged_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not staged_file.exists() and spark.conf.getAll == original_conf


@pytest.mark.parametrize("plan", [plans.quality_verdicts, plans.toxicity_scores])
def test_document_scoring_scans_two_columns_once_without_shuffle(
    spark, data_dir, plan, capsys
):
    physical_plan = get_physical_plan(plan(spark, data_dir), capsys)
    assert (
        "Exchange" not in physical_plan
        and physical_plan.count("ReadSchema: struct<doc_id:bigint,text:string>") == 1
    )
