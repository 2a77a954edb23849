"""Score texts for toxicity with a learned lexicon that also catches misspelled terms.

``fit_lexicon`` learns terms from labelled texts: words, or stems that many words
begin with, which toxic texts use far more than clean ones; a clean text may still quote
them, or be labelled wrongly.  A term's support counts the different words that stand
before it, so copies of one text count once.

A word is looked up by running a Levenshtein automaton of the word over the trie of
the lexicon, which finds every term within one edit.  What a match is worth depends on
how close it is and on its context window: inside quotation marks, or after a word of
reporting, a term is more likely cited than meant.  Those values are learned too.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.common import bounded_sample, stored

WORD = re.compile(r"[^\W_]+")
QUOTES = set("\"'“”„«»‘’‚`")
#: Words before a term that announce a quotation.
REPORTING = {"said", "says", "wrote", "called", "quote", "quoted", "word", "term"}
#: Characters of context looked at on either side of a match.
CONTEXT = 24
#: Words shorter than this must match exactly.
FUZZY_LENGTH = 5
#: Letters of the shortest stem, and of the longest prefix that is counted, which stands for all words beginning with it.
SHORTEST_STEM, LONGEST_STEM = 4, 16
#: Letters of the shortest word that can be a term.
SHORTEST_WORD = 2
#: Toxic uses of a term for each clean one, at least, with half a use added to both.
LEAST_RATIO = 5
#: Least evidence that this isn't chance: how many times likelier its uses are at its own share of toxic ones, as a logarithm.
LEAST_EVIDENCE = 10
#: What a match is worth before any evidence, by (edits, quoted), and how many texts that counts as.
PRIOR_WORTH = {(0, False): 0.95, (0, True): 0.5, (1, False): 0.75, (1, True): 0.4}
PRIOR_ROWS = 4
#: Look-ups that a task keeps before it starts afresh.
KNOWN_WORDS = 300_000


@dataclass
class Lexicon:
    """Terms (True: a stem that words may continue), words known to be clean, and what a match is worth."""

    terms: dict[str, bool]
    clean: frozenset[str] = frozenset()
    worth: dict[tuple[int, bool], float] = field(default_factory=dict)
    rest: float = 0.1

    def __post_init__(self) -> None:
        self.trie: dict = {}
        for term, stem in self.terms.items():
            node = self.trie
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = stem
        fuzzy = [t for t in self.terms if len(t) >= FUZZY_LENGTH]
        # One edit leaves the first two letters of a term whole, or the three that follow them.
        self.heads = {t[:2] for t in self.terms}
        self.tails = {t[2:5] for t in fuzzy}

    def distance(self, word: str) -> int | None:
        """Edits from ``word`` to the nearest term: 0, 1, or None if it takes more."""
        if word[:2] not in self.heads and not any(word[i:i + 3] in self.tails for i in (1, 2, 3)):
            return None
        node = self.trie
        for letter in word:
            if node.get(""):
                return 0
            node = node.get(letter)
            if node is None:
                break
        if node is not None and "" in node:
            return 0
        if len(word) < FUZZY_LENGTH or word in self.clean:
            return None
        return 1 if self._within_one(word) else None

    def _within_one(self, word: str) -> bool:
        """Walk trie and automaton together; a state is (letters of the word used, edits made)."""
        end = len(word)
        todo: list[tuple[dict, frozenset[tuple[int, int]], int]] = [(self.trie, frozenset({(0, 0), (1, 1)}), 0)]
        while todo:
            node, states, depth = todo.pop()
            if "" in node and depth >= FUZZY_LENGTH and any(
                    node[""] or end - at + edits <= 1 for at, edits in states):
                return True
            for letter, child in node.items():
                if not letter:
                    continue
                after = set()
                for at, edits in states:
                    if at < end and word[at] == letter:
                        after.add((at + 1, edits))
                        if not edits and at + 1 < end:
                            after.add((at + 2, 1))
                    if not edits:
                        after |= {(at, 1), (min(at + 1, end), 1)}
                if after:
                    todo.append((child, frozenset(after), depth + 1))
        return False

    def matches(self, text: str, known: dict[str, int | None]) -> list[tuple[int, bool]]:
        """``(edits, quoted)`` for each word of ``text`` that matches a term; ``known`` keeps past look-ups."""
        lowered = text.lower()
        toxic = set()
        for word in set(WORD.findall(lowered)):
            if word not in known:
                known[word] = self.distance(word)
            if known[word] is not None:
                toxic.add(word)
        if not toxic:
            return []
        return [(known[m[0]], _quoted(lowered, m.start(), m.end())) for m in WORD.finditer(lowered) if m[0] in toxic]

    def score(self, text: str | None, known: dict[str, int | None]) -> float:
        """Likelihood that a text is toxic: that of its strongest match."""
        return max((self.worth.get(m, self.rest) for m in set(self.matches(text or "", known))), default=self.rest)


def _quoted(text: str, start: int, end: int) -> bool:
    """Whether the window around a match opens and closes quotation marks or names a quotation."""
    before, after = text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
    return bool(QUOTES & set(before) and QUOTES & set(after)) or not REPORTING.isdisjoint(WORD.findall(before)[-2:])


def choose_terms(support: dict[str, int]) -> dict[str, bool]:
    """Terms among prefixes that are typical of toxic texts; the value is True for a stem.

    Of each chain of such prefixes the shortest stands for all, unless one longer
    prefix holds nearly all of its support: then that one is the term.  Prefixes too short
    for a stem leave it to the longer ones.  A short word ends in a space and is a term as it stands.
    """
    longer: dict[str, list[str]] = defaultdict(list)
    for prefix in support:
        longer[prefix[:-1]].append(prefix)
    terms, todo = {}, [p for p in support if p[:-1] not in support]
    while todo:
        prefix = todo.pop()
        while longer[prefix] and max(support[p] for p in longer[prefix]) >= 0.8 * support[prefix]:
            prefix = max(longer[prefix], key=lambda p: (support[p], p))
        if prefix.endswith(" "):
            terms[prefix[:-1]] = False
        elif len(prefix) >= SHORTEST_STEM:
            terms[prefix] = bool(longer[prefix]) or len(prefix) == LONGEST_STEM
        else:
            todo += longer[prefix]
    return terms


def _prefixes(words: DataFrame) -> DataFrame:
    """A row for each prefix of a word, and for a word too short for a stem one with a space after it."""
    lengths = F.sequence(F.lit(SHORTEST_STEM - 1), F.greatest(F.lit(SHORTEST_STEM - 1), F.least(F.length("word"), F.lit(LONGEST_STEM))))
    prefixes = F.transform(lengths, lambda n: F.substring("word", F.lit(1), n))
    whole = F.array(F.concat("word", F.lit(" ")))
    return words.withColumn("prefix", F.explode(
        F.when(F.length("word") >= SHORTEST_STEM, prefixes).when(F.length("word") == SHORTEST_STEM - 1, F.concat(prefixes, whole))
        .otherwise(whole))).drop("word")


def is_typical(toxic_uses: int, clean_uses: int, toxic: int, clean: int) -> bool:
    """Whether so many of the toxic and clean texts that use a term make it typical of toxic ones, and not by chance."""
    share, uses = (toxic + 0.5) / (toxic + clean + 1), toxic_uses + clean_uses
    evidence = sum(n * math.log(n / uses / part) for n, part in ((toxic_uses, share), (clean_uses, 1 - share)) if n)
    return toxic_uses + 0.5 >= LEAST_RATIO * (clean_uses + 0.5) and evidence >= LEAST_EVIDENCE


def _learn_terms(sample: DataFrame, tokens: DataFrame, least: int, toxic: int, clean: int) -> dict[str, bool]:
    """Terms from ``tokens (toxic, word, before)`` of ``sample``, which has so many toxic and clean texts.

    Only prefixes that pass reach the driver.  They are then counted by texts, as one long text may repeat a rare
    word in many places.
    """
    words = tokens.select("toxic", "word", "before").distinct().groupBy("word").agg(
        F.count_if(F.col("toxic") == 1).alias("n"), F.count_if(F.col("toxic") == 0).alias("n_clean"))
    support = _prefixes(words).groupBy("prefix").agg(F.sum("n").alias("n"), F.sum("n_clean").alias("n_clean"))
    often = F.col("n") + 0.5 >= LEAST_RATIO * (F.col("n_clean") + 0.5)
    found = {r.prefix: r.n for r in support.where((F.col("n") >= least) & often).collect()}

    def prefixes_of(word: str) -> list[str]:
        prefixes = [word[:n] for n in range(SHORTEST_STEM - 1, min(len(word), LONGEST_STEM) + 1)]
        return [p for p in (*prefixes, word + " ") if p in found]

    def users(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[str]] = {}
        for batch in batches:
            rows = []
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                words = set(WORD.findall(text.lower()))
                known.update((w, prefixes_of(w)) for w in words if w not in known)
                rows += [(prefix, label) for prefix in {p for w in words for p in known[w]}]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()),
                                              pa.array([r[1] for r in rows], pa.int32())], names=["prefix", "toxic"])

    texts = sample.select("text", "toxic").mapInArrow(users, "prefix string, toxic int").groupBy("prefix").agg(
        F.count_if(F.col("toxic") == 1).alias("n"), F.count_if(F.col("toxic") == 0).alias("n_clean")).collect()
    uses = {r.prefix: (min(r.n, found[r.prefix]), r.n_clean) for r in texts}
    return choose_terms({p: n for p, (n, n_clean) in uses.items() if n >= least and is_typical(n, n_clean, toxic, clean)})


def _matched_cells(sample: DataFrame, lexicon: Lexicon) -> dict[tuple[int, bool], tuple[int, int]]:
    """For each kind of match, the toxic texts whose strongest match is of it, and all such texts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int | None] = {}
        for batch in batches:
            rows = [(*max(lexicon.matches(text, known), key=PRIOR_WORTH.get, default=(-1, False)), toxic)
                    for text, toxic in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()),
                                              pa.array([r[1] for r in rows], pa.bool_()),
                                              pa.array([r[2] for r in rows], pa.int32())],
                                             names=["edits", "quoted", "toxic"])

    cells = sample.select("text", F.col("toxic").cast("int")).mapInArrow(find, "edits int, quoted boolean, toxic int")
    return {(r.edits, r.quoted): (r.toxic, r.n) for r in cells.groupBy("edits", "quoted").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect()}


def _clean_lookalikes(words: DataFrame, lexicon: Lexicon) -> frozenset[str]:
    """Words of clean texts within one edit of a term."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [w for w in batch.column(0).to_pylist() if lexicon.distance(w) is not None]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["word"])

    return frozenset(r.word for r in words.mapInArrow(near, "word string").collect())


def fit_lexicon(labelled: DataFrame, max_rows: int = 20_000, least: int = 5,
                text_col: str = "text", label_col: str = "toxic") -> Lexicon:
    """Learn a lexicon from labelled texts, of which about ``max_rows`` are used.

    A term needs a support of ``least`` in toxic texts, however many there are.
    Rows without text or label are ignored.  Without toxic rows the lexicon is empty
    and every text gets the same low score.

    What a misspelled match is worth is measured on texts whose clean look-alikes were
    not known beforehand, as will be the case for new texts.
    """
    usable = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")).where(
        "text IS NOT NULL AND toxic IS NOT NULL")
    sample = stored(bounded_sample(usable, max_rows, "text").distinct(), "labelled-texts")
    toxic, clean = sample.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    words = F.split(F.lower("text"), r"[^\p{L}\p{N}]+")
    tokens = sample.select("toxic", "text", words.alias("words")).select(
        "toxic", F.pmod(F.xxhash64("text"), F.lit(2)).alias("half"),
        F.explode(F.arrays_zip(F.col("words").alias("word"), F.concat(F.array(F.lit("")), "words").alias("before")))
        .alias("t")).select("toxic", "half", "t.word", "t.before").where(F.length("word") >= SHORTEST_WORD)
    lexicon = Lexicon(_learn_terms(sample, tokens, least, toxic, clean))
    if not lexicon.terms:
        return lexicon
    clean_tokens = tokens.where("toxic = 0")
    seen = _clean_lookalikes(clean_tokens.where("half = 0").select("word").distinct(), lexicon)
    cells = _matched_cells(sample.where(F.pmod(F.xxhash64("text"), F.lit(2)) == 1), Lexicon(lexicon.terms, seen))
    worth = {cell: (cells.get(cell, (0, 0))[0] + PRIOR_ROWS * prior) / (cells.get(cell, (0, 0))[1] + PRIOR_ROWS)
             for cell, prior in PRIOR_WORTH.items()}
    missed, unmatched = cells.get((-1, False), (0, 0))
    unseen = _clean_lookalikes(clean_tokens.where("half = 1").select("word").distinct(), lexicon)
    return Lexicon(lexicon.terms, seen | unseen, worth, (missed + 0.1) / (unmatched + 1))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``score_col`` from 0 to 1 (replaced if it exists).

    Null and empty texts get the score of a text without any match.  Repeated rows come back as often as they came in.
    """

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, int | None] = {}
        for texts in batches:
            if len(known) > KNOWN_WORDS:
                known.clear()
            yield pa.array([lexicon.score(t.as_py(), known) for t in texts], pa.float64())

    return docs.withColumn(score_col, F.arrow_udf(score, "double")(F.col(text_col)))
