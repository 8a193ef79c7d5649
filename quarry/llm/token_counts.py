"""Token counts by a compiled finite-state tokenizer.

A byte-pair vocabulary with end-of-word symbols is compiled, as words come up,
into a deterministic transducer: reading one symbol moves it to the next state
and emits how many tokens the best segmentation gained.  White space always
returns the transducer to its start, so the effect of a whole piece of text on
any starting state is summed up by the open word at its left end, the tokens
between, and the open word at its right end.  These summaries compose
associatively; long documents are cut into pieces that are counted
independently and joined by a prefix scan.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import Memo, read_documents

#: White space as the tokenizer's patterns see it, and the characters only Python counts as such.
SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
PYTHON_ONLY = re.compile("[\x1c-\x1f]")
PIECE_CHARS = 1 << 20
#: A word of Latin letters with at most one comma or full stop: its split and lower case need no library call.
PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+[,.]?")
#: How byte-level vocabularies write the bytes that are no printable Latin-1 character.
BYTE_CHARS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}


class State(dict):
    """One state: symbol -> (next state, tokens gained), compiled when a symbol is first read there."""

    __slots__ = ("compile", "open")

    def __missing__(self, symbol: str) -> tuple[State, int]:
        move = self[symbol] = self.compile(self.open, symbol)
        return move


class CountingTransducer:
    """Counts the tokens of one pre-token, symbol by symbol.

    A state lists every suffix of the input read so far that begins some longer
    token, with the token before that suffix and the tokens emitted up to it.
    The last token of each prefix is the vocabulary entry whose pairing with its
    predecessor byte-pair merging would keep; there is exactly one, which makes
    the next state and the emitted count unique.  At ``limit`` states the
    compiled table is dropped and grows anew.
    """

    def __init__(self, vocab: dict[str, int], merges: list, end: str, limit: int = 200_000):
        self.end, self.limit = end, limit
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(merges)}
        marked = end[0]
        # the end mark becomes one character, so that every symbol of a word is one position
        self.mark = "\0"
        plain = {t[: -len(end)] + self.mark if t.endswith(end) and t != end else t for t in vocab}
        self.ranks = {tuple(x[: -len(end)] + self.mark if x.endswith(end) and marked in x else x for x in p): i for p, i in self.ranks.items()}
        self.vocab = plain
        self.prefixes = {t[:k] for t in plain for k in range(1, len(t) - t.endswith(self.mark))}
        self.keeps = Memo(self._keeps)
        self.reset()

    def reset(self) -> None:
        self.states: dict[tuple, State] = {}
        self.start = self.state((("", "", 0),))

    def state(self, entries: tuple) -> State:
        found = self.states.get(entries)
        if found is None:
            found = self.states[entries] = State()
            found.compile, found.open = self.move, entries
        return found

    def symbols(self, token: str) -> list[str]:
        """Characters of a token, the end mark joined to the last one."""
        return [*token[:-2], token[-2:]] if token.endswith(self.mark) else list(token)

    def _keeps(self, pair: tuple[str, str]) -> bool:
        """Whether byte-pair merging leaves the boundary between two neighbouring tokens."""
        parts, ranks, none = [*self.symbols(pair[0]), *self.symbols(pair[1])], self.ranks, 1 << 40
        while len(parts) > 1:
            found = [ranks.get(p, none) for p in zip(parts, parts[1:])]
            best = min(found)
            if best == none:
                break
            i = found.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts == [t for t in pair if t]

    def move(self, entries: tuple, symbol: str) -> tuple[State, int]:
        """Next state and tokens gained; counts in a state are relative to its newest boundary."""
        for suffix, before, n in entries:
            token = suffix + symbol
            if token in self.vocab and self.keeps[before, token]:
                gained = n + 1
                break
        else:
            raise ValueError(f"no token covers {symbol!r}")
        if symbol[-1] == self.mark:  # the word ends
            return self.start, gained
        longer = [(s + symbol, b, n - gained) for s, b, n in entries if s + symbol in self.prefixes]
        return self.state((*longer, ("", token, 0))), gained

    def count(self, word: str) -> int:
        """Tokens of one pre-token."""
        if len(self.states) > self.limit:
            self.reset()
        state, total = self.start, 0
        for symbol in word[:-1]:
            state, gained = state[symbol]
            total += gained
        return total + state[word[-1] + self.mark][1]


class TokenCounter:
    """Token counts of text pieces for one tokenizer file, special strings counted as one token each."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            model = json.load(f)
        self.library = Tokenizer.from_file(path)
        self.special = re.compile("|".join(re.escape(t["content"]) for t in model["added_tokens"]) or r"(?!)")
        bpe = model["model"]
        self.word = CountingTransducer(bpe["vocab"], bpe["merges"], bpe["end_of_word_suffix"]).count
        self.runs = Memo(self._run, 500_000)

    def _run(self, run: str) -> int:
        """Tokens of a run of text without white space."""
        if PLAIN.fullmatch(run):
            word, tail = run.lower(), ""
            if word[-1] in ",.":
                word, tail = word[:-1], word[-1]
            return self.word(word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_CHARS)) + (self.runs[tail] if tail else 0)
        total = len(self.special.findall(run))
        for part in self.special.split(run) if total else (run,):
            for word, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part)):
                total += self.word(word)
        return total

    def split(self, text: str) -> list[str]:
        """Runs between white space; an open end gives a run, a white-space end gives an empty string."""
        return SPACE.split(text)

    def count(self, text: str) -> int:
        """Tokens of a text whose both ends are closed."""
        runs = self.split(text) if PYTHON_ONLY.search(text) else text.split()
        return sum(map(self.runs.__getitem__, filter(None, runs)))

    def summary(self, text: str) -> tuple[str, int | None, str]:
        """Effect of a piece: (open left run, tokens between or null if no white space was met, open right run)."""
        first, last = SPACE.search(text), None
        if not first:
            return text, None, ""
        end = len(text)
        while end and SPACE.match(text[end - 1]) is None:
            end -= 1
        last = text[end:]
        return text[: first.start()], self.count(text[first.end(): end]), last

    def join(self, a: tuple, b: tuple) -> tuple:
        """Compose the summaries of two neighbouring pieces."""
        if a[1] is None:
            return (a[0] + b[0], None, "") if b[1] is None else (a[0] + b[0], b[1], b[2])
        if b[1] is None:
            return a[0], a[1], a[2] + b[0]
        return a[0], a[1] + self.count(a[2] + b[0]) + b[1], b[2]

    def total(self, pieces: list[tuple]) -> int:
        """Tokens of a document from its pieces in order, joined pairwise as a balanced scan."""
        while len(pieces) > 1:
            pieces = [self.join(*pieces[i:i + 2]) if i + 1 < len(pieces) else pieces[i] for i in range(0, len(pieces), 2)]
        left, n, right = pieces[0]
        return self.count(left) + (n or 0) + self.count(right)


COUNTERS = Memo(TokenCounter, 4)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Tokens of every document's whole text, without added special tokens.

    Returns ``doc_id, n_bytes, n_tokens, over_limit``, one row per input row.  A
    null text counts as empty (0 bytes, 0 tokens).  Repeated rows are returned as
    often as they come; null ids are kept.  Other columns are ignored.

    ``tokenizer`` is the path of a byte-pair tokenizer file with an end-of-word
    mark, readable on every worker.  Only piece summaries are shuffled.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    last = F.floor(F.greatest(F.char_length("t") - 1, F.lit(0)) / piece_chars).cast("int")
    pieces = (
        docs.select("doc_id", text.alias("t"))
        .select("doc_id", F.xxhash64("t").alias("h"), F.octet_length("t").cast("long").alias("n_bytes"), last.alias("last"),
                F.posexplode(F.transform(F.sequence(F.lit(0), last), lambda k: F.substring(F.col("t"), k * piece_chars + 1, F.lit(piece_chars)))).alias("k", "piece"))
    )

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = COUNTERS[tokenizer]
        for b in batches:
            rows = [counter.summary(x) if last else ("", counter.count(x), "") for x, last in zip(b["piece"].to_pylist(), b["last"].to_pylist())]
            left, n, right = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], b["h"], b["n_bytes"], b["k"], pa.array(left, pa.string()), pa.array(n, pa.int64()), pa.array(right, pa.string())],
                names=["doc_id", "h", "n_bytes", "k", "head", "n", "tail"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    counted = pieces.mapInArrow(summaries, f"doc_id {doc_id}, h long, n_bytes long, k int, head string, n long, tail string")

    @F.pandas_udf("long")
    def joined(parts):
        import pandas as pd

        counter = COUNTERS[tokenizer]
        return pd.Series([None if p is None else counter.total([(x["head"], None if pd.isna(x["n"]) else int(x["n"]), x["tail"]) for x in p]) for p in parts], dtype="Int64")

    whole = counted.groupBy("doc_id", "h", "n_bytes").agg(
        F.array_sort(F.collect_set(F.struct("k", "head", "n", "tail"))).alias("parts"), F.count_if(F.col("k") == 0).alias("copies"))
    n = F.when(F.size("parts") == 1, F.col("parts")[0]["n"]).otherwise(joined(F.when(F.size("parts") > 1, F.col("parts"))))
    return (
        whole.select("doc_id", "n_bytes", n.alias("n_tokens"), "copies")
        .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
        .drop("copy")
    )


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every stored document under the lower-case word vocabulary in ``$TOKENIZER_DIR``."""
    return count_tokens(read_documents(spark, base), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
