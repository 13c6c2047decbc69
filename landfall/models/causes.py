"""Identify likely causes of failed loads by mining templates from their error messages.

Messages are never compared pairwise. Variable parts with a recognizable format are masked by regex. The
rest, such as role names, are detected because they are rare at their position in the message while the
surrounding words are common.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    every,
    lit,
    md5,
    median,
    mode,
    nullif,
    posexplode,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from landfall.functions.names import table_name_from_task
from landfall.functions.runs import TASK_KEY, has_failed, has_retryable_code
from landfall.operators.skew import materialize_if_large, lookup_join

PLACEHOLDER = "<*>"
# A word is variable if the message's median word frequency, counted by position, is at least this multiple of its own.
RARITY = 3

# Stack frames show where a load failed, not why.
_STACK_FRAME = r"(?m)^[ \t]+(at |\.\.\. \d+ more).*$"
_VARIABLE_PART = "|".join(
    [
        r"(?<!\w)'[^'\n]*+'",
        r'"[^"\n]*+"',
        r"`[^`\n]*+`",
        r"(?<!\S)[^\s/]*+/\S*+",
        r"(?<![\w.-])[A-Za-z_.-]*+\d[\w.-]*+",
        r"(?<![\w\[])[A-Z]++_[A-Z_]++\b",
    ]
)


def mask_message(message: Column, table_name: Column) -> Column:
    """Collapse a message to one line, strip stack frames and mask quoted values, paths, numbers and table names."""
    without_values = regexp_replace(
        regexp_replace(message, _STACK_FRAME, ""), _VARIABLE_PART, PLACEHOLDER
    )
    words = split(trim(regexp_replace(without_values, r"\s+", " ")), " ")
    task_table = nullif(table_name, lit(""))
    return array_join(
        transform(
            words, lambda word: when(word == task_table, PLACEHOLDER).otherwise(word)
        ),
        " ",
    )


def learn_templates(masked_messages: DataFrame) -> DataFrame:
    """Infer a ``template`` for each distinct :func:`mask_message` result, given as ``shape_id`` and ``shape``."""
    words = split("shape", " ")
    join_keys = ["length", "place", "word"]
    occurrences = masked_messages.select(
        "shape_id",
        array_size(words).alias("length"),
        posexplode(words).alias("place", "word"),
    )
    word_frequencies = (
        lookup_join(
            occurrences,
            occurrences.groupBy(*join_keys).count(),
            join_keys,
            spread_by=["shape_id"],
        )
        .groupBy("shape_id")
        .agg(
            sort_array(collect_list(struct("place", "word", "count"))).alias("words"),
            median("count").alias("typical"),
        )
    )

    def mask_if_rare(word: Column) -> Column:
        return when(word["count"] * RARITY <= col("typical"), PLACEHOLDER).otherwise(
            word["word"]
        )

    return word_frequencies.select(
        "shape_id", array_join(transform("words", mask_if_rare), " ").alias("template")
    )


def group_failures_by_cause(runs: DataFrame) -> DataFrame:
    """Return one row per likely cause with its run, task and feed counts, time range and latest message.

    Failures with different error codes are separate causes, even if their messages match. A missing code is
    imputed from the most similar failures that have one. Failures without a message are grouped by code alone.
    """
    fallback_cause = concat_ws(" ", lit("(no message)"), "code")
    masked_message = nullif(
        mask_message(col("error_message"), table_name_from_task("name")), lit("")
    )
    task_failures = materialize_if_large(
        runs.filter(has_failed())
        .groupBy(masked_message.alias("shape"), "error_code", *TASK_KEY)
        .agg(
            count("*").alias("runs"),
            F.min("scheduled_time").alias("first_seen"),
            F.max(struct("scheduled_time", "run_id", "error_message")).alias("latest"),
        )
        .withColumn("shape_id", md5("shape"))
    )
    most_common_code = mode("error_code", deterministic=True).alias("usual_code")
    masked_messages = (
        task_failures.dropna(subset="shape")
        .groupBy("shape_id", "shape")
        .agg(most_common_code)
    )
    templates = learn_templates(masked_messages).join(
        masked_messages.drop("shape"), "shape_id"
    )
    template_codes = templates.groupBy("template").agg(
        mode("usual_code", deterministic=True).alias("template_code")
    )
    templates = lookup_join(
        templates, template_codes, ["template"], spread_by=["shape_id"]
    )
    return (
        lookup_join(
            task_failures, templates, ["shape_id"], spread_by=TASK_KEY, how="left"
        )
        .withColumn("code", coalesce("error_code", "usual_code", "template_code"))
        .groupBy(coalesce("template", fallback_cause).alias("cause"), "code")
        .agg(
            every(has_retryable_code()).alias("retryable"),
            F.sum("runs").alias("n_runs"),
            count_distinct(*TASK_KEY).alias("n_tasks"),
            count_distinct("database_name", "schema_name").alias("n_feeds"),
            F.min("first_seen").alias("first_seen"),
            F.max("latest")["scheduled_time"].alias("last_seen"),
            F.max("latest")["error_message"].alias("latest_message"),
        )
        .withColumnRenamed("code", "error_code")
    )
