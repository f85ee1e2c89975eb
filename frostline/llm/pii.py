"""Finding and redacting personal data with weak supervision. Executors run SQL functions only.

Well-formed email and IP addresses, card numbers and international phone numbers are always reported. Names, street
addresses, national phone and id numbers, bank accounts, secrets and disguised email addresses are reported where a
classifier, learned from the votes of unreliable labelers, finds them likely.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.llm.expressions import let, running, substrings, sanitize_text
from frostline.llm.pii_labelers import RECOGNIZERS, find_candidate_spans
from frostline.llm.pii_model import SpanModel, fit_span_model


class PiiDetector:
    """Learns its span ``model`` from every ``text`` of a corpus, and can then be applied to that or any other."""

    def __init__(self, corpus: DataFrame, threshold: float = 0.5):
        self._candidates = find_candidate_spans(sanitize_text())
        self._threshold = threshold
        self.model: SpanModel = fit_span_model(
            corpus.select(F.inline(self._candidates))
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Add ``spans`` of each whole ``text``: ``kind``, ``start``, ``end``, ``certain`` and ``probability``.

        Offsets are in code points with an exclusive end. Spans go by start, then in the order of ``FINDERS``, and may
        overlap. A null or empty text has none, and a long one is searched to its end. Repeated rows stay, and an empty
        table gives no rows. Other columns pass through, except that one named ``spans`` is replaced.
        """
        return docs.withColumn("spans", self._spans())

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span in ``text`` by its kind, as in ``[EMAIL]``; spans that overlap become one.

        Texts without spans, null ones included, and all other columns are unchanged.
        """

        def rewritten(spans: Column) -> Column:
            redacted = let(
                running(spans["end"], F.greatest),
                lambda reach: _redact_spans(sanitize_text(), spans, reach),
            )
            return F.when(F.size(spans) == 0, F.col("text")).otherwise(redacted)

        return docs.withColumn("text", let(self._spans(), rewritten))

    def _spans(self) -> Column:
        def judged(candidate: Column) -> Column:
            return F.struct(
                F.lit([finder.kind for finder in RECOGNIZERS])[
                    candidate["finder"]
                ].alias("kind"),
                *(candidate[name].alias(name) for name in ("start", "end", "certain")),
                F.when(candidate["certain"], 1.0)
                .otherwise(self.model.probability(candidate))
                .alias("probability"),
            )

        scored = F.transform(F.sort_array(self._candidates), judged)
        likely = F.filter(
            scored,
            lambda span: span["certain"] | (span["probability"] >= self._threshold),
        )
        return let(likely, _drop_nested_spans)


def _drop_nested_spans(spans: Column) -> Column:
    """Drop the uncertain spans that lie wholly within what comes before them."""

    def kept(reach: Column) -> Column:
        return F.filter(
            spans,
            lambda span, at: span["certain"]
            | (span["end"] > _previous_max_end(reach, at)),
        )

    return let(running(spans["end"], F.greatest), kept)


def _redact_spans(text: Column, spans: Column, reach: Column) -> Column:
    def gap(end: Column, at: Column) -> Column:
        start = _previous_max_end(reach, at)
        return F.struct(start.alias("start"), F.greatest(start, end).alias("end"))

    def tag(span: Column, at: Column) -> Column:
        return F.when(
            span["start"] >= _previous_max_end(reach, at),
            F.format_string("[%S]", span["kind"]),
        )

    gaps = substrings(
        text, F.transform(F.array_append(spans["start"], F.length(text)), gap)
    )
    return F.array_join(
        F.zip_with(
            gaps,
            F.transform(spans, tag),
            lambda kept, mark: F.concat_ws("", kept, mark),
        ),
        "",
    )


def _previous_max_end(reach: Column, at: Column) -> Column:
    return F.coalesce(F.get(reach, at - 1), F.lit(0))
