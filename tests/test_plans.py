"""Physical plans: counting stays in the JVM, top-k limits before the exchange,
and scans read only the columns and rows they need."""

from pyspark.sql import functions as F

from wordshift.operators import generate
from wordshift.plans import corpus, revisions


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_pair_counting_runs_without_python_or_joins(spark, sf001):
    counts = corpus.yearly_pair_counts(spark, sf001)
    plan = plan_of(counts)
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Join" not in plan
    assert "Generate" in plan


def test_scans_prune_columns_and_push_filters(spark, sf001):
    fetched = revisions.latest_successful_fetch(spark, sf001)
    plan = plan_of(fetched)
    assert "ReadSchema: struct<fetch_id:bigint,rev_id:bigint,page_id:bigint,fetched_at:timestamp_ntz,status:int,html:binary>" in plan
    years = corpus.article_year(spark, sf001)
    assert "ReadSchema: struct<path:string>" in plan_of(years)
    dated = corpus.articles(spark, sf001).where(F.col("path").startswith("corpus/batch_000001"))
    assert "PushedFilters: [IsNotNull(path), StringStartsWith(path,corpus/batch_000001)]" in plan_of(dated)


def test_adjacent_bigrams_have_no_join(spark):
    df = spark.createDataFrame([(["a", None, "b", "c"],)], "tokens ARRAY<STRING>")
    assert "Join" not in plan_of(generate.adjacent_bigrams(df, keep=[]))
