"""Detect licence texts in documents, even when they are reflowed, commented out or lightly edited.

Each text is run through a single suffix automaton built from all templates. Long matches that appear in the same order
in text and template are chained into spans that cover enough of the template. The scan is map-only, with no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cohortline.llm.arrays import Words, expand_counts, find_true_runs
from cohortline.llm.corpus import Corpus
from cohortline.llm.license_templates import PHRASES, TEMPLATES
from cohortline.llm.suffix_automaton import Match, SuffixAutomaton
from cohortline.llm.tasks import Columns, make_text_udf
from cohortline.operators.batches import register_pickle_by_value

register_pickle_by_value(__name__)

# A template shorter than this is weaker evidence, so even a full match scores less than 1.
CONFIDENT_MATCH_WORDS = 25
# Size limit for a custom template table, because the automaton of all templates is sent to every task.
MAX_TEMPLATE_BYTES = 4 << 20

_IS_WORD_BYTE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_UNKNOWN = -1
_FINDINGS_SCHEMA = """n_words LONG, mentions ARRAY<STRUCT<label: STRING, start: LONG>>, spans ARRAY<STRUCT<label: STRING,
start: LONG, end: LONG, template_start: LONG, template_end: LONG, n_matched: LONG, coverage: DOUBLE>>"""


class Span(NamedTuple):
    """The word range ``[start, end)`` of a text, in which ``n_matched`` words of a template occur in order."""

    label: str
    start: int
    end: int
    template_start: int
    template_end: int
    n_matched: int
    coverage: float


class LicenseScanner:
    """Finds fuzzy matches of ``templates`` and exact matches of ``phrases``, both given as (label, text) pairs.

    Matches of at least ``min_match`` words are chained across gaps of at most ``max_gap`` words. A chain qualifies
    if it covers at least ``min_coverage`` of its template's words.
    """

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        phrases: Sequence[tuple[str, str]] = PHRASES,
        min_match: int = 4,
        max_gap: int = 20,
        min_coverage: float = 0.7,
    ):
        self.labels, patterns = zip(*phrases, *templates)
        self.n_phrases = len(phrases)
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        words = _tokenize_words([pattern.encode() for pattern in patterns])
        self.shortest = min(min_match, *words.counts)
        if self.shortest < 1:
            raise ValueError(
                "every wording needs a word, and min_match must be positive"
            )
        self.vocabulary, tokens = np.unique(words.hashes(), return_inverse=True)
        self.automaton = SuffixAutomaton(
            [
                pattern_tokens.tolist()
                for pattern_tokens in np.split(tokens, words.offsets[1:-1])
            ],
            min_match,
        )

    @classmethod
    def including(cls, templates_df: DataFrame) -> "LicenseScanner":
        """Build a scanner from the built-in templates plus those in a DataFrame of ``label`` and ``text``.

        Rows are deduplicated, and those with a null or no words are ignored. Raises ``ValueError`` if the table is too large.
        """
        distinct_templates = (
            templates_df.selectExpr("string(label) AS label", "string(text) AS text")
            .dropna()
            .distinct()
        )
        if (
            distinct_templates.selectExpr(
                "nvl(sum(octet_length(label || text)), 0)"
            ).first()[0]
            > MAX_TEMPLATE_BYTES
        ):
            raise ValueError(
                f"licence templates may hold at most {MAX_TEMPLATE_BYTES} bytes"
            )
        custom_templates = [
            (label, text)
            for label, text in sorted(distinct_templates.collect())
            if _tokenize_words([text.encode()]).counts[0]
        ]
        return cls([*TEMPLATES, *custom_templates])

    def scan(self, bodies: Sequence[bytes]) -> Columns:
        """Return the word count, phrase mentions and template spans of each text."""
        words = _tokenize_words(bodies)
        mentions = [[] for _ in bodies]
        template_matches = [defaultdict(list) for _ in bodies]
        for text_index, match in self._matches(words):
            if match.template >= self.n_phrases:
                template_matches[text_index][match.template].append(match)
            elif match.length == len(self.automaton.templates[match.template]):
                mentions[text_index].append(
                    (self.labels[match.template], match.end - match.length)
                )
        spans = [
            _select_best_spans(
                [
                    span
                    for matches in by_template.values()
                    for span in self._chains(matches)
                ]
            )
            for by_template in template_matches
        ]
        return words.counts, mentions, spans

    def _matches(self, words: Words) -> Iterator[tuple[int, Match]]:
        """Yield (text index, match) pairs. Unknown words reset the automaton, so short runs of known words are skipped."""
        hashes = words.hashes()
        vocab_indices = np.minimum(
            np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1
        )
        tokens = np.insert(
            np.where(self.vocabulary[vocab_indices] == hashes, vocab_indices, _UNKNOWN),
            words.offsets[1:],
            _UNKNOWN,
        )
        text_starts = words.offsets + np.arange(len(words.offsets))
        starts, ends = find_true_runs(tokens != _UNKNOWN)
        run_indices, run_offsets = expand_counts(
            np.where(ends - starts >= self.shortest, ends - starts + 1, 0)
        )
        positions = starts[run_indices] + run_offsets
        for match in self.automaton.long_matches(tokens[positions].tolist()):
            text_index = (
                text_starts.searchsorted(positions[match.end], side="right") - 1
            )
            yield text_index, match._replace(
                end=int(positions[match.end] - text_starts[text_index])
            )

    def _chains(self, matches: Sequence[Match]) -> Iterator[Span]:
        """Return the best chain ending at each match of a single template, keeping those that reach ``min_coverage``."""
        label = self.labels[matches[0].template]
        template_length = len(self.automaton.templates[matches[0].template])
        chains: list[Span] = []
        for _, end, template_end, length in matches:
            start = end - length
            template_start = template_end - length
            n_matched = length
            for previous in reversed(chains):
                text_distance = end - previous.end
                template_distance = template_end - previous.template_end
                if text_distance > length + self.max_gap:
                    break
                gain = min(length, text_distance, template_distance)
                if (
                    gain > 0
                    and template_distance <= length + self.max_gap
                    and previous.n_matched + gain > n_matched
                ):
                    start = previous.start
                    template_start = previous.template_start
                    n_matched = previous.n_matched + gain
            chains.append(
                Span(
                    label,
                    start,
                    end,
                    template_start,
                    template_end,
                    n_matched,
                    n_matched / template_length,
                )
            )
        return (chain for chain in chains if chain.coverage >= self.min_coverage)


def scan_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Add ``n_words``, ``mentions``, ``spans``, their sorted distinct ``labels``, and a ``score`` from 0 to 1.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased, indexed from 0. A mention
    is a phrase's ``label`` and ``start``. Where spans mostly overlap, the best-matching template is kept. The
    score is the best span's coverage, discounted for short templates, or 0 if there are no spans. Each row is scanned
    independently, regardless of its id, and null text is treated as empty.
    """
    corpus = Corpus(docs)
    scan_udf = make_text_udf((scanner or LicenseScanner()).scan, _FINDINGS_SCHEMA)
    span_scores_sql = f"transform(found.spans, span -> least(span.coverage, span.n_matched / {CONFIDENT_MATCH_WORDS}))"
    return corpus.result(
        corpus.rows.withColumn("found", scan_udf(corpus.body)),
        **{name: col("found")[name] for name in ("n_words", "mentions", "spans")},
        labels=expr("sort_array(array_union(found.mentions.label, found.spans.label))"),
        score=expr(f"nvl(array_max({span_scores_sql}), 0D)"),
    )


def _tokenize_words(bodies: Sequence[bytes]) -> Words:
    return Words.of([body.lower() for body in bodies], _IS_WORD_BYTE)


def _select_best_spans(spans: Sequence[Span]) -> list[Span]:
    """Greedily select spans that are less than half covered by better selected spans, and return them in text order."""
    covered = bytearray(max((span.end for span in spans), default=0))
    selected = []
    for span in sorted(
        spans,
        key=lambda span: (-span.n_matched * span.coverage, span.start, span.label),
    ):
        if 2 * covered.count(1, span.start, span.end) < span.end - span.start:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
            selected.append(span)
    return sorted(selected, key=lambda span: span.start)
