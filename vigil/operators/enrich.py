"""Model-assisted diagnosis: prompts, replies and per-field fallback to rules.

Text models are asked, per incident, for a classification, then for a cause
given that classification, then for remediation steps given both. Who answers
is a function of the caller's: ``live_answers`` calls a model service,
``recorded_answers`` reads replies that were stored before. A question without
a usable answer falls back for its own field only.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil import session
from vigil.functions.common import is_blank, utc_iso, ws_trim
from vigil.functions.constants import (
    CHECK_TYPES, CLASSIFICATION_BY_CHECK_TYPE, RULES_PROVIDER, UNKNOWN_CLASSIFICATION,
)
from vigil.operators.incidents import classification_of, remediations_of, root_cause_of
from vigil.operators.store import incident_tables

# Functions of this module run inside Python workers; ship them by value so
# executors need only pandas and pyspark, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CALL_KINDS = ("classification", "root_cause", "remediation")
_WS = r"[\x{0000}-\x{0020}]"
MIN_STEP_LENGTH = 10


def _string_at(doc: Column, path: str) -> Column:
    value = F.try_variant_get(doc, path, "variant")
    return F.when(
        F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")
    )


def reply_text(response_json: Column) -> Column:
    """Reply text of either provider shape: ``choices[0].message.content``,
    else ``content[0].text``; error bodies and unreadable JSON give null."""
    doc = F.try_parse_json(response_json)
    return F.coalesce(
        _string_at(doc, "$.choices[0].message.content"), _string_at(doc, "$.content[0].text")
    )


def extract_completions(replies: DataFrame) -> DataFrame:
    return replies.select(
        "reply_id",
        "incident_id",
        "call_kind",
        "provider",
        reply_text(F.col("response_json")).alias("reply_text"),
    )


def clean_label(text: Column) -> Column:
    """Trim, drop one quote at each end, drop a leading ``Category:``, trim, upper-case."""
    t = ws_trim(text)
    t = F.regexp_replace(t, r"^['\"]", "")
    t = F.regexp_replace(t, r"['\"]$", "")
    t = F.regexp_replace(t, rf"^Category:{_WS}*", "")
    return F.upper(ws_trim(t))


def clean_classifications(completions: DataFrame) -> DataFrame:
    """Classification replies as upper-case labels (not checked against the classes)."""
    return completions.filter(
        (F.col("call_kind") == "classification")
        & F.col("reply_text").isNotNull()
        & ~is_blank(F.col("reply_text"))
    ).select("reply_id", "incident_id", "provider", clean_label(F.col("reply_text")).alias("label"))


def parse_steps(text: Column, min_length: int = MIN_STEP_LENGTH) -> Column:
    """Split a reply into steps without numbering or bullets; keep lines over
    ``min_length`` characters; with none left, the whole reply is the step.
    A null reply gives null, so callers can fall back to other steps."""

    def clean(line: Column) -> Column:
        line = ws_trim(line)
        line = F.regexp_replace(line, rf"^[0-9]+[.)]{_WS}*", "")
        line = F.regexp_replace(line, rf"^[-*]{_WS}*", "")
        return ws_trim(line)

    kept = F.filter(F.transform(F.split(text, "\n"), clean), lambda s: F.length(s) > min_length)
    return F.when(text.isNotNull(), F.when(F.size(kept) > 0, kept).otherwise(F.array(text)))


def parse_remediations(completions: DataFrame) -> DataFrame:
    return completions.filter(
        (F.col("call_kind") == "remediation") & F.col("reply_text").isNotNull()
    ).select("reply_id", "incident_id", parse_steps(F.col("reply_text")).alias("steps"))


def model_vs_rules_agreement(labels: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per provider: labels joined to stored incidents and how many agree exactly."""
    joined = labels.join(incidents.select("incident_id", "classification"), "incident_id")
    agree = F.coalesce(F.col("label") == F.col("classification"), F.lit(False))
    return (
        joined.groupBy("provider")
        .agg(F.count(F.lit(1)).alias("label_count"), F.count_if(agree).alias("agree_count"))
        .withColumn(
            "agreement_rate",
            F.col("agree_count").cast("double") / F.col("label_count").cast("double"),
        )
    )


def _fmt(value: Column) -> Column:
    return F.when(value.isNotNull(), F.format_number(value, 2).alias("v"))


def _check_line(c: Column, i: Column) -> Column:
    parts = [
        F.format_string("%d.", i + 1),
        F.when(c["table_name"].isNotNull(), F.concat(F.lit("table "), c["table_name"])),
        F.concat(F.lit("type "), c["check_type"]),
        F.when(c["actual_value"].isNotNull(), F.concat(F.lit("value "), _fmt(c["actual_value"]))),
        F.when(c["threshold"].isNotNull(), F.concat(F.lit("threshold "), _fmt(c["threshold"]))),
        F.when(c["check_time"].isNotNull(), F.concat(F.lit("at "), utc_iso(c["check_time"]))),
        F.when(c["details_json"].isNotNull(), F.concat(F.lit("details "), c["details_json"])),
    ]
    return F.concat_ws(" ", *parts)


def diagnosis_prompts(groups: DataFrame) -> DataFrame:
    """Classification, root-cause and remediation prompts for each failure group.

    Numbers are shown with two decimals; missing parts are left out.
    """
    checks = F.array_join(F.transform("checks", _check_line), "\n")
    classes = ", ".join([*CLASSIFICATION_BY_CHECK_TYPE.values(), UNKNOWN_CLASSIFICATION])
    table = F.coalesce(F.col("table_name"), F.lit("an unnamed table"))
    return groups.select(
        "table_name",
        "check_type",
        "group_no",
        F.concat(
            F.lit("Classify this data-quality incident as one of: " + classes + ".\nFailed checks:\n"),
            checks,
            F.lit("\nAnswer with the category only."),
        ).alias("classification_prompt"),
        F.concat(
            F.lit("These checks failed on "), table, F.lit(":\n"), checks,
            F.lit("\nIn one or two sentences, what is the most likely root cause?"),
        ).alias("root_cause_prompt"),
        F.concat(
            F.lit("These checks failed on "), table, F.lit(":\n"), checks,
            F.lit("\nList three concrete remediation steps, one per line."),
        ).alias("remediation_prompt"),
    )


#: ``provider(kind, prompts)`` returns one response body per prompt, null on failure.
Provider = Callable[[str, pd.Series], pd.Series]
#: ``ask(kind, questions)`` takes ``incident_id, prompt`` and returns ``incident_id,
#: provider, answer``, at most one row per incident; ``answer`` may be null.
Ask = Callable[[str, DataFrame], DataFrame]


def usable(kind: str, text: Column) -> Column:
    """The reply's text if it answers that kind of question, else null."""
    content = clean_label(text) if kind == "classification" else ws_trim(text)
    return F.when(~is_blank(text) & (content != ""), text)


def live_answers(name: str, provider: Provider, max_attempts: int = 3) -> Ask:
    """Answers from a model service, asked in Arrow batches.

    A batch that fails ``max_attempts`` times is halved until the prompts that
    fail stand alone; only those stay without an answer. Answers are written
    once and read back, so later steps do not call the service again.
    """

    def attempt(kind: str, prompts: pd.Series) -> list[str | None]:
        for _ in range(max_attempts):
            try:
                return list(provider(kind, prompts))
            except Exception:
                continue
        if len(prompts) < 2:
            return [None] * len(prompts)
        half = len(prompts) // 2
        return attempt(kind, prompts[:half]) + attempt(kind, prompts[half:])

    def ask(kind: str, questions: DataFrame) -> DataFrame:
        def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                replies = pd.Series(attempt(kind, batch["prompt"]), dtype=object)
                yield pd.DataFrame({"incident_id": batch["incident_id"].to_numpy(), "response_json": replies})

        spark = questions.sparkSession
        folder = session.new_folder(spark, f"answers-{kind}")
        replies = questions.select("incident_id", "prompt").mapInPandas(call, "incident_id string, response_json string")
        replies.select("incident_id", reply_text(F.col("response_json")).alias("answer")).write.parquet(folder)
        answers = spark.read.parquet(folder)
        return answers.where("answer is not null").select("incident_id", F.lit(name).alias("provider"), "answer")

    return ask


def recorded_answers(replies: DataFrame, prefer: tuple[str, ...]) -> Ask:
    """Answers from stored replies, which stand in for calls to a service.

    The first provider in ``prefer`` with any reply about an incident speaks
    for it; its latest usable reply of each kind is the answer.
    """
    place = F.array_position(F.array(*[F.lit(p) for p in prefer]), F.col("provider"))
    text, time = F.col("text"), F.struct("replied_at", "reply_id")
    latest = [
        F.max_by("text", F.when((F.col("call_kind") == kind) & usable(kind, text).isNotNull(), time)).alias(kind)
        for kind in CALL_KINDS
    ]
    answers = (
        replies.where(F.col("provider").isin(*prefer))
        .withColumn("text", reply_text(F.col("response_json")))
        .groupBy("incident_id", "provider").agg(*latest)
        .groupBy("incident_id").agg(F.min_by(F.struct("provider", *CALL_KINDS), place).alias("said"))
    )

    def ask(kind: str, questions: DataFrame) -> DataFrame:
        return questions.select("incident_id").join(answers, "incident_id").select(
            "incident_id", F.col("said.provider").alias("provider"), F.col(f"said.{kind}").alias("answer"))

    return ask


def enrich_incidents(incidents: DataFrame, ask: Ask) -> DataFrame:
    """One row per stored incident, diagnosed by models where they answer.

    Each field is the model's answer, else what the store holds, else the
    rule's. ``provider`` names who was asked with success, or ``rules``.
    """

    def asked(df: DataFrame, kind: str, prompt: Column) -> DataFrame:
        answers = ask(kind, df.select("incident_id", prompt.alias("prompt"))).select(
            "incident_id", F.col("provider").alias(f"_{kind}_by"), usable(kind, F.col("answer")).alias(f"_{kind}"))
        return df.withColumn(f"_{kind}_prompt", prompt).join(answers, "incident_id", "left")

    stored = lambda name: F.nullif(F.col(name), F.lit(""))
    parts = F.split("affected_components", ",")
    known = F.get(F.filter(parts, lambda part: part.isin(*CHECK_TYPES)), F.lit(0))
    about = F.concat(F.lit("Repeated data-quality checks failed on: "), F.coalesce("affected_components", F.lit("unknown")))
    classes = ", ".join([*CLASSIFICATION_BY_CHECK_TYPE.values(), UNKNOWN_CLASSIFICATION])

    first = asked(incidents, "classification", F.concat(about, F.lit(f"\nAnswer with one category of: {classes}.")))
    label = F.coalesce(clean_label(F.col("_classification")), stored("classification"), classification_of(known))
    first = first.withColumn("classification", label)

    about = F.concat(about, F.lit("\nCategory: "), F.col("classification"))
    second = asked(first, "root_cause", F.concat(about, F.lit("\nWhat is the most likely cause? Use one or two sentences.")))
    table = F.get(incident_tables(F.col("affected_components")), F.lit(0))
    cause = F.coalesce(
        ws_trim(F.col("_root_cause")), stored("root_cause_explanation"), root_cause_of(F.col("classification"), table))
    second = second.withColumn("root_cause_explanation", cause)

    about = F.concat(about, F.lit("\nCause: "), F.col("root_cause_explanation"))
    third = asked(second, "remediation", F.concat(about, F.lit("\nList three steps that repair it, one per line.")))
    steps = parse_steps(F.col("_remediation"))
    return third.select(
        "incident_id",
        F.coalesce(*[f"_{kind}_by" for kind in CALL_KINDS], F.lit(RULES_PROVIDER)).alias("provider"),
        "classification",
        ws_trim(F.col("_root_cause")).alias("model_cause"),
        steps.alias("model_steps"),
        "root_cause_explanation",
        F.coalesce(
            steps, F.split(stored("recommended_remediations"), ";"), remediations_of(F.col("classification")),
        ).alias("recommended_remediations"),
        F.col("_root_cause_prompt").alias("cause_prompt"),
        F.col("_remediation_prompt").alias("steps_prompt"),
    )
