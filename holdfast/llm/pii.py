"""PII detection and redaction: regexes generate candidate spans, and calibrated gradient-boosted trees classify them.

The trees are trained with MLlib and compiled to a SQL expression, so inference runs entirely in Spark SQL.
"""

import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.expressions import let, named_struct, array_slice
from holdfast.llm.pii_candidates import KINDS, find_candidate_spans
from holdfast.llm.tables import Lookup, join_findings, document_key
from holdfast.storage import materialize

MAX_EXAMPLES = 100_000
MIN_PROBABILITY = 0.8
GBT_PARAMS = {
    "maxIter": 12,
    "maxDepth": 5,
    "stepSize": 0.4,
    "minInstancesPerNode": 5,
    "seed": 0,
}

_TREE_LINE = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<threshold>\S+)\)|Predict: (?P<leaf>\S+)"
)


@dataclass(frozen=True)
class SpanModel:
    """A span classifier: the ensemble's margin as SQL over `features`, and (min margin, probability) calibration steps."""

    margin_sql: str
    calibration: tuple[tuple[float, float], ...]

    def probability(self, margin: Column) -> Column:
        steps = [
            F.when(margin >= min_margin, probability)
            for min_margin, probability in reversed(self.calibration)
        ]
        return F.coalesce(*steps, F.lit(0.0))


def fit_span_model(annotated: DataFrame, max_examples: int = MAX_EXAMPLES) -> SpanModel:
    """Train a span classifier on documents (doc_id, text) fully annotated with `spans` (kind, start, end).

    Uses at most `max_examples` candidates, split by document: 75% to train the trees and 25% to calibrate them with
    isotonic regression. If either split is empty, the model assigns every candidate a probability of zero.
    """
    labels = (
        annotated.select(document_key(), F.inline("spans"))
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    join_keys = ["doc", "kind", "start", "end"]
    candidates = (
        find_candidate_spans(annotated)
        .join(labels, join_keys, "left")
        .fillna(0.0, "label")
    )
    examples = materialize(
        candidates.orderBy(F.xxhash64("doc"), *join_keys, "features")
        .limit(max_examples)
        .coalesce(1)
    )
    is_holdout = F.pmod(F.hash("doc"), F.lit(4)) == 0
    if not all(examples.agg(F.count_if(is_holdout), F.count_if(~is_holdout)).first()):
        return SpanModel("0D", ())
    gbt = GBTClassifier(**GBT_PARAMS).fit(
        examples.filter(~is_holdout).withColumn("features", array_to_vector("features"))
    )
    nodes = _TREE_LINE.finditer(gbt.toDebugString)

    def compile_subtree() -> str:
        node = next(nodes)
        if node["leaf"]:
            return f"{node['leaf']}D"
        return f"if(features[{node['feature']}] <= {node['threshold']}D, {compile_subtree()}, {compile_subtree()})"

    margin_sql = " + ".join(
        f"{weight!r}D * {compile_subtree()}" for weight in gbt.treeWeights
    )
    calibrator = IsotonicRegression().fit(
        examples.filter(is_holdout).select(
            "label", F.expr(margin_sql).alias("features")
        )
    )
    points = list(
        zip(
            calibrator.boundaries.toArray().tolist(),
            calibrator.predictions.toArray().tolist(),
        )
    )
    steps = [
        ((low + high) / 2, p_high)
        for (low, p_low), (high, p_high) in zip(points, points[1:])
        if p_high > p_low
    ]
    return SpanModel(margin_sql, (points[0], *steps))


def find_pii(
    docs: DataFrame, model: SpanModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Return doc_id and the detected `spans` (kind, start, end, certain, probability) for each row.

    Spans are sorted by kind, in `KINDS` order, and then by start. Offsets are in code points and `end` is exclusive.
    Null text has no spans.
    """
    spans_by_kind = F.flatten(
        F.array(*[F.filter("spans", _has_kind(kind)) for kind in KINDS])
    )
    return _with_spans(docs, model, min_probability).select(
        "doc.doc_id", spans_by_kind.alias("spans")
    )


def redact(
    docs: DataFrame, model: SpanModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Replace each PII span in `text` with a tag for its kind, such as [EMAIL]. Overlapping spans share one tag."""

    def redact_text(characters: Column) -> Column:
        def slice_text(start: Column, stop: Column) -> Column:
            return F.array_join(
                array_slice(characters, start.cast("int"), (stop - start).cast("int")),
                "",
            )

        def redact_segment(span: Column, covered_end: Column) -> Column:
            tagged = F.format_string(
                "%s[%s]", slice_text(covered_end, span["start"]), F.upper(span["kind"])
            )
            return F.when(span["start"] >= covered_end, tagged)

        suffix = slice_text(F.array_max("spans.end"), F.size(characters))
        return F.concat(
            F.array_join(F.zip_with("spans", "covered", redact_segment), ""), suffix
        )

    text = F.when(
        F.size("spans") > 0, let(F.split("row.text", ""), redact_text)
    ).otherwise(F.col("row.text"))
    rows = _with_spans(docs, model, min_probability)
    return rows.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _has_kind(kind: str):
    return lambda span: span["kind"] == kind


def _with_spans(docs: DataFrame, model: SpanModel, min_probability: float) -> DataFrame:
    """Return each row with its `spans`, sorted by start, and `covered`, the maximum end of the spans before each one.

    Spans marked `certain` are always kept. Others must meet `min_probability` and extend past all preceding spans.
    """
    scored = find_candidate_spans(docs).withColumn(
        "probability", let(F.expr(model.margin_sql), model.probability)
    )
    window = Window.partitionBy("doc").orderBy(
        "start", F.desc("end"), F.desc("certain"), F.desc("probability"), "kind"
    )
    covered_end = F.coalesce(
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    span = F.struct("kind", "start", "end", "certain", "probability")
    sorted_spans = F.array_sort(
        F.collect_list(
            named_struct(place=F.col("place"), span=span, covered=F.col("covered"))
        )
    )
    doc_spans = (
        scored.filter(F.col("certain") | (F.col("probability") >= min_probability))
        .withColumns({"place": F.row_number().over(window), "covered": covered_end})
        .filter("certain OR end > covered")
        .groupBy("doc")
        .agg(
            sorted_spans["span"].alias("spans"),
            sorted_spans["covered"].alias("covered"),
        )
    )
    empty_spans = F.array().cast(doc_spans.schema["spans"].dataType)
    return join_findings(docs, Lookup(doc_spans, F.size("spans"))).withColumn(
        "spans", F.coalesce("spans", empty_spans)
    )
