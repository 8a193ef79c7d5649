"""Toxicity by a weighted grammar of insults, threats, targets, negation and reported speech.

Small transducers read the classes of a clause's words and are composed into one.
An insult counts fully when it is aimed at someone ("you are an idiot", "idiots like
them"); a word that no one is called ("full of trash") counts only where such words
are frequent in the document.  A negation before it or a speaker being quoted
keeps a single insult below the threshold.  A threat is a vow by the speaker to harm someone.
The weights of harmful words, and of word beginnings for inflected forms, are learned
from labelled documents on top of a short list of plain insults.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import Memo, held_out, read_documents, unused
from quarry.llm.labelled import labelled_sample
from quarry.session import table_path

# Word classes of the grammar, in English, German, French and Spanish.
INSULTS = "idiot idiots moron morons stupid pathetic loser losers scum trash worthless disgusting clown imbecile bastard vermin idiota imbécil dumm dummkopf abschaum connard crétin".split()
THREATS = "kill hurt destroy strangle stab burn beat shoot smash umbringen töten verbrennen schlagen tuer brûler frapper matar quemar golpear".split()
TARGETS = "you your you're he he's she she's they they're them him her people du dich dein euch ihr sie tu te toi vous ton votre il elle ils elles tú te usted él ella ellos".split()
LINKS = "are is was were be a an the such so very really just all both absolute complete total utter bist seid ist sind ein eine so sehr es êtes est sont un une si très eres es son una tan muy".split()
ALIKE = "like wie comme como".split()
NEGATIONS = "not never isn't aren't wasn't no without nicht kein keine nie pas jamais no nunca".split()
REPORTS = "said says wrote claimed called quoted sagte sagt schrieb dit écrit dijo escribió".split()
SPEAKERS = "i we".split()
INTENTS = "will shall going gonna".split()
VOWS = "i'll we'll werde werden vais allons voy vamos".split()
PLAIN, HARM, THREAT, TARGET, LINK, LIKE, NEGATION, REPORT, SPEAKER, INTENT, VOW = range(11)
CLASSES = {
    w: c for c, words in (
        (LINK, LINKS), (THREAT, THREATS), (TARGET, TARGETS), (LIKE, ALIKE), (NEGATION, NEGATIONS), (REPORT, REPORTS), (SPEAKER, SPEAKERS), (INTENT, INTENTS), (VOW, VOWS),
    ) for w in words
}
SEED_WEIGHT = 2.0
#: What a harmful word of full weight adds when aimed at someone, and when not.
AIMED, LOOSE = 1.5, 0.5
NEGATED, REPORTED = 0.3, 0.35
#: Words that are not aimed count by their number in so many words of text.
STRETCH = 300
#: So many of the strongest clauses decide, however long the text is.
STRONGEST = 3
STEMS = (4, 5, 6)
WORD = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)?")
# a comma or colon beside a quotation mark joins the quotation to its speaker
CLAUSE_END = re.compile(r"[.;!?\n]|[,:](?!\s*[\"'“”„«»‘’])")


def aim(state: int, word: int) -> int:
    """Machine: 1 from someone named over linking words to what they are called."""
    return int(word == TARGET or bool(state) and word in (LINK, HARM, NEGATION))


def negation(state: int, word: int) -> int:
    """Machine: above 0 for three words after a negation."""
    return 3 if word == NEGATION else max(0, state - 1)


def likeness(state: int, word: int) -> int:
    """Machine: 3 when an insult is followed by "like" and someone."""
    return {HARM: 1, LIKE: 2 * (state == 1), TARGET: 3 * (state == 2)}.get(word, 0)


def vow(state: tuple, word: int) -> tuple:
    """Machine: (speaker, vow, threat, target), each the words it still reaches; (-1, 0, 0, 0) when a threat is made."""
    speaker, vowed, threat, target = (max(0, s - 1) for s in state)
    if word == NEGATION:
        return 0, 0, 0, 0
    if word == SPEAKER:
        speaker = 3
    elif word == VOW or word == INTENT and speaker:
        vowed = 12
    elif word == THREAT and vowed:
        threat = 4
    elif word == TARGET and vowed:
        target = 4
    return (-1, 0, 0, 0) if threat and target else (speaker, vowed, threat, target)


START = (0, 0, 0, (0, 0, 0, 0), False)


def compose(key: tuple) -> tuple:
    """One move of the composed transducer: next states, factor on an aimed and on a loose harmful word, weight added."""
    (aimed, negated, like, threat, reported), word = key
    states = aim(aimed, word), negation(negated, word), likeness(like, word), vow(threat, word), reported or word == REPORT
    factor = NEGATED if negated else 1.0
    added = AIMED * ((states[2] == 3) + (states[3][0] == -1))
    return states, (AIMED * factor, 0.0) if aimed else (0.0, LOOSE * factor), added


class Grammar:
    """Scores texts with the learned weights of words and word beginnings."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self.moves = Memo(compose)
        self.tokens = Memo(self.token)

    def harm(self, word: str) -> float:
        """0 for a harmless word, up to 1 for one of full weight."""
        weight = max([self.weights.get(word, 0.0), *(self.weights.get(word[:k] + "*", 0.0) for k in STEMS if len(word) >= k)])
        return min(1.0, weight / SEED_WEIGHT)

    def token(self, token: str) -> int:
        """1 if a run between white space holds a harmful or threatening word."""
        return int(any(self.harm(w) > 0 or CLASSES.get(w) == THREAT for w in WORD.findall(token.lower())))

    def clause(self, words: list[str]) -> tuple[float, float]:
        """Weight of a clause's harm that is aimed at someone, and of the rest."""
        state, aimed, loose = START, 0.0, 0.0
        for w in words:
            harm = self.harm(w)
            state, (directed, other), added = self.moves[state, HARM if harm else CLASSES.get(w, PLAIN)]
            aimed += harm * directed + added
            loose += harm * other
        final = REPORTED if state[-1] else 1.0
        return aimed * final, loose * final

    def score(self, text: str) -> float:
        """0 for a text with no matched clause, towards 1 with the weight of those matched."""
        words = text.split()
        if not any(map(self.tokens.__getitem__, words)):
            return 0.0
        clauses = [self.clause(WORD.findall(c.replace("’", "'"))) for c in CLAUSE_END.split(text.lower())]
        aimed = sum(heapq.nlargest(STRONGEST, (a for a, _ in clauses)))
        return 1 - math.exp(-aimed - sum(l for _, l in clauses) / max(1.0, len(words) / STRETCH))


def terms(text: str) -> set[str]:
    """Distinct lower-case words of a text and their beginnings, marked with a star."""
    words = set(WORD.findall(text.lower()))
    return words | {w[:k] + "*" for w in words for k in STEMS if len(w) >= k}


def learn_weights(sample: DataFrame, margin: float = 0.75, most: int = 20_000) -> dict[str, float]:
    """Weights of the words and beginnings that mark toxic documents of a labelled sample.

    A term's weight is the cautious end (two standard errors down) of its log
    odds between toxic and other documents, less ``margin``; terms at or below
    zero and beyond the ``most`` strongest are dropped, and so are beginnings that
    hardly occur outside one learned word.
    """
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            seen = (Counter(), Counter())
            for label, text in zip(b["label"].to_pylist(), b["text"].to_pylist()):
                seen[label].update(terms(text))
            # terms of one harmless document can't matter, but those of toxic ones must meet their harmless uses
            words = list(seen[0] | seen[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), *(pa.array([s[w] for w in words], pa.int64()) for s in seen)], names=["term", "clean", "toxic"])

    size = dict(sample.groupBy("label").count().collect())
    clean, toxic = size.get(0, 0), size.get(1, 0)
    if not toxic:
        return dict.fromkeys(INSULTS, SEED_WEIGHT)
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    found = (
        sample.mapInArrow(counts, "term string, clean long, toxic long")
        .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic > 2")
        .select("term", "toxic", (odds - 2 * error - margin).alias("weight")).where("weight > 0").orderBy(F.desc("weight"), "term").limit(most)
    )
    rows = found.collect()
    words = Counter()
    for r in rows:
        if r.term[-1] != "*":
            for k in STEMS:
                words[r.term[:k] + "*"] = max(words[r.term[:k] + "*"], r.toxic)
    learned = {r.term: r.weight for r in rows if r.term[-1] != "*" or r.toxic > 1.5 * words[r.term]}
    return learned | {w: max(SEED_WEIGHT, learned.get(w, 0.0)) for w in INSULTS}


def score_toxicity(docs: DataFrame, weights: dict[str, float], name: str = "score") -> DataFrame:
    """``docs`` with the column ``name`` (0 to 1) added; a null or empty text scores 0.

    Whole texts are read.  Every row and column stays; a column of that name is replaced.
    """
    kept = docs.drop(name)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(weights)
        for b in batches:
            yield b.append_column(name, pa.array([grammar.score(t or "") for t in b["text"].to_pylist()], pa.float64()))

    schema = ", ".join(f"`{n}` {t}" for n, t in kept.dtypes)
    return kept.mapInArrow(scored, f"{schema}, `{name}` double")


def drop_toxic(docs: DataFrame, weights: dict[str, float], most: float = 0.5) -> DataFrame:
    """``docs`` that score below ``most``; all columns stay.  Null and empty texts stay too."""
    score = unused("toxicity", docs)
    return score_toxicity(docs, weights, score).where(F.col(score) < most).select(docs.columns)


def learn_toxicity(spark: SparkSession, docs: DataFrame, base: str, per_class: int = 4000) -> dict[str, float]:
    """Weights learned from the stored labels of ``docs``, from at most ``per_class`` documents of each kind."""
    return learn_weights(labelled_sample(docs, spark.read.parquet(table_path(base, "labels")), "toxic", per_class, thinned=(1,)))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every stored document, with the fifth that no weight was learned from marked."""
    docs = read_documents(spark, base).select("doc_id", "text")
    scored = score_toxicity(docs, learn_toxicity(spark, docs, base))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
