"""Secret scans: fixed patterns, and formats that a probabilistic automaton learns from what they find."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.llm.common import map_batches, saved, texts_of
from recspark.operators.ordering import group_quantiles

#: Kinds of the fixed patterns, in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex")
LEARNED = "format"
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_CHARS = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: What the learned formats score: long runs of the characters of credentials. A full stop at the end belongs
#: to the sentence.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{11,}[A-Za-z0-9+/_=-]")
ALPHABET = 68
#: Count that a state has of each character it never saw.
UNSEEN = 1e-6
#: Fewer values don't show a format.
LEAST_VALUES = 20
MERGE_ALPHA = 0.05
LOWEST_SHARE = 0.02
#: A state that fewer examples reach, or less than one example in ``STATE_SHARE``, says too little to stand for itself.
LEAST_EXAMPLES = 12
STATE_SHARE = 500
#: Follows the last character of a value; not in the alphabet.
END = " "
#: Characters by which each pass over the values lengthens the prefixes it counts.
LEVELS = 8
#: A value must be this many times likelier as a credential. An ordinary run then passes at most once in as many.
LEAST_ODDS = 10_000
SPAN = "struct<kind:string,start:int,end:int,value:string>"


def fixed_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Matches of the fixed patterns as (kind, start, end, value), sorted by start and then kind."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= ASSIGN_CHARS]
    if "AKIA" in text:
        found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def candidate_spans(text: str, taken: list[tuple]) -> list[tuple[str, int, int, str]]:
    """Runs that look like a credential by their characters alone and are new beside the sorted spans in ``taken``.

    A run that meets an assigned value is known, and so is one that lies inside another span. A longer run around a
    key is not: it may be a token of another format.
    """
    # spans of one kind don't overlap, so one walk along each list finds the span that a run can meet
    lists = [(kind, [span for span in taken if span[0] == kind]) for kind in KINDS]
    places = dict.fromkeys(KINDS, 0)
    found = []
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        known = False
        for kind, spans in lists:
            at = places[kind]
            while at < len(spans) and spans[at][2] <= start:
                at += 1
            places[kind] = at
            if at < len(spans) and spans[at][1] < end:
                known |= kind == "assign" or (spans[at][1] <= start and end <= spans[at][2])
        if not known:
            found.append((LEARNED, start, end, match[0]))
    return found


def fewest_examples(n_values: int) -> int:
    """How many of ``n_values`` examples must reach a state of the prefix tree for it to stand for itself."""
    return min(n_values, max(LEAST_EXAMPLES, n_values // STATE_SHARE))


def tree_of(values: Sequence[str]) -> dict[str, dict[str, int]]:
    """The prefixes that enough of ``values`` share, each with the count of every character that follows it."""
    tree = defaultdict(Counter)
    for value in values:
        for at, character in enumerate(value + END):
            tree[value[:at]][character] += 1
    return {prefix: after for prefix, after in tree.items() if after.total() >= fewest_examples(len(values))}


class Automaton:
    """A probabilistic automaton inferred from examples by merging compatible states of their prefix tree.

    Two states are compatible when the Hoeffding bound can't tell apart how often each ends and how often each
    character follows, and when the same holds for the states that follow. States are tried in the order of their
    shortest prefix, as in the ALERGIA algorithm. A state with few examples would pass every such test, so it becomes
    part of the state before it: the random part of a key is one state that follows itself. Characters never seen in
    a state have a small share.

    ``tree`` and :func:`weigh` take counts that were summed elsewhere; otherwise both come from ``values``.
    """

    def __init__(self, values: Sequence[str] = (), tree: dict[str, dict[str, int]] | None = None):
        self.bound = math.sqrt(0.5 * math.log(2 / MERGE_ALPHA))
        self.infer(tree_of(values) if tree is None else tree)
        self.weigh(Counter(step for value in values for step in self.steps(value)))

    def infer(self, tree: dict[str, dict[str, int]]) -> None:
        prefixes = sorted(tree, key=lambda prefix: (len(prefix), prefix))
        place = {prefix: state for state, prefix in enumerate(prefixes)}
        self.size = [dict(tree[prefix]) for prefix in prefixes]
        self.count = [sum(after.values()) for after in self.size]
        self.next = [{c: place[prefix + c] for c in tree[prefix] if prefix + c in place} for prefix in prefixes]
        kept = {0: 0}
        while edge := next(((k, c) for k in kept for c in sorted(self.next[k]) if self.next[k][c] not in kept), None):
            parent, character = edge
            state = self.next[parent][character]
            home = next((k for k in kept if self.compatible(k, state)), None)
            if home is None:
                kept[state] = len(kept)
            else:
                self.next[parent][character] = home
                self.fold(home, state)
        self.next = [{c: kept[state] for c, state in self.next[k].items()} for k in kept]
        self.states = list(kept.values())

    def compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            m, n = self.count[a], self.count[b]
            most = self.bound * (1 / math.sqrt(m) + 1 / math.sqrt(n))
            for character in self.size[a].keys() | self.size[b].keys():
                if abs(self.size[a].get(character, 0) / m - self.size[b].get(character, 0) / n) > most:
                    return False
                if character in self.next[a] and character in self.next[b]:
                    pairs.append((self.next[a][character], self.next[b][character]))
        return True

    def fold(self, a: int, b: int) -> None:
        """Add the counts of the tree below ``b`` to the states that ``a`` leads to."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.count[a] += self.count[b]
            for character, n in self.size[b].items():
                self.size[a][character] = self.size[a].get(character, 0) + n
            for character, state in self.next[b].items():
                if character in self.next[a]:
                    pairs.append((self.next[a][character], state))
                else:
                    self.next[a][character] = state

    def steps(self, value: str) -> Iterator[tuple[int, str]]:
        """Each state that ``value`` passes, with the character that follows there."""
        state = 0
        for character in value + END:
            yield state, character
            state = self.next[state].get(character, state)

    def weigh(self, counts: dict[tuple[int, str], int]) -> None:
        """Set how often the examples take each of their :func:`steps`."""
        self.size = [{} for _ in self.states]
        for (state, character), n in counts.items():
            self.size[state][character] = n
        self.count = [sum(after.values()) for after in self.size]
        self.logs = [{c: self.log_share(n, total) for c, n in after.items()}
                     for after, total in zip(self.size, self.count)]
        self.unseen = [self.log_share(0, total) for total in self.count]

    @staticmethod
    def log_share(n: int, total: int) -> float:
        return math.log((n + UNSEEN) / (total + UNSEEN * ALPHABET))

    def score(self, value: str) -> float:
        """The natural log probability of the characters and the end of ``value``."""
        state, total = 0, 0.0
        for character in value + END:
            total += self.logs[state].get(character, self.unseen[state])
            state = self.next[state].get(character, state)
        return total

    def likelihood(self, value: str) -> float:
        """:func:`score` for each character, so that long and short values compare."""
        return self.score(value) / (len(value) + 1)

    def likelihood_without(self, value: str) -> float:
        """The :func:`likelihood` that the example ``value`` has by the counts of all other examples."""
        own = Counter(self.steps(value))
        passed = Counter()
        for (state, _), n in own.items():
            passed[state] += n
        return sum(n * self.log_share(self.size[state][character] - n, self.count[state] - passed[state])
                   for (state, character), n in own.items()) / (len(value) + 1)


class OrdinaryRuns:
    """How probable a run of characters is in ordinary text, each character given the one before.

    ``pairs`` takes counts that were summed elsewhere; otherwise they come from ``values``.
    """

    def __init__(self, values: Sequence[str] = (), pairs: dict[tuple[str, str], int] | None = None):
        self.pairs = Counter(pair for value in values for pair in self.steps(value)) if pairs is None else Counter(pairs)
        self.before = Counter()
        for (first, _), n in self.pairs.items():
            self.before[first] += n

    @staticmethod
    def steps(value: str) -> Iterator[tuple[str, str]]:
        return zip(END + value, value + END)

    def score(self, value: str) -> float:
        return sum(math.log((self.pairs[step] + 1) / (self.before[step[0]] + ALPHABET)) for step in self.steps(value))


def tallied(values: DataFrame, steps: Callable[[int, str], Iterable[tuple]]) -> DataFrame:
    """Count the steps ``(place, character)`` of all ``(format, value)``, as ``(format, place, character, n)``."""

    def tally(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        counts = Counter((number, *step) for number, value in zip(*(column.to_pylist() for column in batch.columns))
                         for step in steps(number, value))
        if not counts:
            return None
        numbers, places, characters = zip(*counts)
        return pa.record_batch([pa.array(numbers, pa.int32()), pa.array(map(str, places), pa.string()),
                                pa.array(characters, pa.string()), pa.array(counts.values(), pa.int64())],
                               names=["format", "place", "character", "n"])

    return map_batches(values, tally, "format int, place string, character string, n long").groupBy(
        "format", "place", "character").agg(F.sum("n").alias("n"))


def ordinary_runs(values: DataFrame) -> OrdinaryRuns:
    """Learn from every distinct ``value``."""
    rows = tallied(values.select(F.lit(0).alias("format"), "value").distinct(),
                   lambda _, value: OrdinaryRuns.steps(value)).collect()
    return OrdinaryRuns(pairs={(r.place, r.character): r.n for r in rows})


def prefix_trees(values: DataFrame, n_values: list[int]) -> list[dict[str, dict[str, int]]]:
    """:func:`tree_of` the values of each format in ``(format, value)``.

    Each pass lengthens the prefixes that enough values share. Their number depends on ``STATE_SHARE`` and not on
    the number of values.
    """
    least = [fewest_examples(n) for n in n_values]
    trees = [{} for _ in least]
    depth, open_ = 0, {(number, "") for number in range(len(least))}
    while open_:

        def steps(number: int, value: str) -> Iterator[tuple[str, str]]:
            if (number, value[:depth]) in open_:
                for at, character in enumerate((value + END)[depth:depth + LEVELS], depth):
                    yield value[:at], character

        shared = tallied(values, steps).groupBy("format", "place").agg(
            F.sum("n").alias("n"), F.collect_list(F.struct("character", "n")).alias("after")).where(
            F.col("n") >= F.get(F.array(*map(F.lit, least)), F.col("format")))
        found = shared.collect()
        for r in found:
            trees[r.format][r.place] = dict(map(tuple, r.after))
        depth += LEVELS
        open_ = {(r.format, r.place + character) for r in found if len(r.place) == depth - 1
                 for character, n in r.after if character != END and n >= least[r.format]}
    return trees


def learn_formats(values: DataFrame) -> list[tuple[Automaton, float]]:
    """Automata for the kinds of the labelled ``(kind, value)``, each with the least likelihood of its format.

    Each learns from all distinct values of a kind. The least likelihood is the lowest fiftieth of these values, each
    judged by the others. Kinds with fewer than 20 values share an automaton, which also learns from the other kinds
    if these values are still too few. Fewer than 20 values in all teach nothing.
    """
    labelled = saved(values.select("kind", F.rtrim(F.col("value"), F.lit(".")).alias("value")).distinct(), "labelled")
    n_values = {r.kind: r["count"] for r in labelled.groupBy("kind").count().collect()}
    formats = [[kind] for kind in KINDS if n_values.get(kind, 0) >= LEAST_VALUES]
    if rare := [kind for kind in KINDS if 0 < n_values.get(kind, 0) < LEAST_VALUES]:
        formats.append(rare if sum(n_values[kind] for kind in rare) >= LEAST_VALUES else list(n_values))
    sizes = [sum(n_values[kind] for kind in kinds) for kinds in formats]
    if not sizes or max(sizes) < LEAST_VALUES:
        return []
    numbers = F.array_compact(F.array(*[F.when(F.col("kind").isin(kinds), i) for i, kinds in enumerate(formats)]))
    examples = labelled.select(F.explode(numbers).alias("format"), "value")
    automata = [Automaton(tree=tree) for tree in prefix_trees(examples, sizes)]
    counts = [{} for _ in automata]
    for r in tallied(examples, lambda number, value: automata[number].steps(value)).collect():
        counts[r.format][int(r.place), r.character] = r.n
    for automaton, steps in zip(automata, counts):
        automaton.weigh(steps)

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = [automata[number].likelihood_without(value)
                  for number, value in zip(*(column.to_pylist() for column in batch.columns))]
        return pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], names=["format", "score"])

    lowest = group_quantiles(saved(map_batches(examples, judge, "format int, score double"), "likelihoods"),
                             "format", "score", [LOWEST_SHARE])
    return [(automata[r.format], r.quantiles[0]) for r in lowest.orderBy("format").collect()]


def is_credential(value: str, formats: list[tuple[Automaton, float]], ordinary: OrdinaryRuns) -> bool:
    """Whether a learned format fits ``value`` like its own kind, and far better than ordinary text does."""
    least = ordinary.score(value) + math.log(LEAST_ODDS)
    return any(automaton.likelihood(value) >= lowest and automaton.score(value) >= least
               for automaton, lowest in formats)


def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(doc_id, spans)`` with every secret of each whole text.

    ``spans`` lists (kind, start, end, value), sorted by start, in code points with the end exclusive. Fixed
    patterns find assigned values, access keys and hexadecimal keys, the leftmost that don't overlap for each
    kind. They also serve as labels: automata learn the formats of the values found, and any other long run of
    credential characters that one of them finds as likely as its own kind, and far likelier than ordinary text is,
    joins as ``format``. A null text
    counts as empty and has no spans; repeated rows stay; other columns are left out.
    """

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        fixed, open_ = [], []
        for text in batch.column(1).to_pylist():
            fixed.append(fixed_spans(text))
            open_.append(candidate_spans(text, fixed[-1]))
        as_spans = lambda rows: pa.array([[dict(zip(("kind", "start", "end", "value"), s)) for s in r] for r in rows],
                                         span_type)
        return pa.record_batch([batch.column(0), as_spans(fixed), as_spans(open_)], names=["doc_id", "fixed", "open"])

    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                    ("value", pa.string())]))
    rows = texts_of(docs, id_col, text_col)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    found = saved(map_batches(rows, scan, f"doc_id {id_type}, fixed array<{SPAN}>, open array<{SPAN}>"), "secrets")
    formats = learn_formats(found.select(F.inline("fixed")))
    ordinary = ordinary_runs(found.select(F.inline("open")))

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept = [[s for s in spans if is_credential(s["value"], formats, ordinary)] for spans in batch.column(2).to_pylist()]
        return pa.record_batch([batch.column(0), batch.column(1), pa.array(kept, span_type)],
                               names=["doc_id", "fixed", "learned"])

    judged = map_batches(found, judge, f"doc_id {id_type}, fixed array<{SPAN}>, learned array<{SPAN}>")
    by_start = F.array_sort(F.concat("fixed", "learned"), lambda a, b: a["start"] - b["start"])
    return judged.select("doc_id", F.when(F.size("learned") > 0, by_start).otherwise(F.col("fixed")).alias("spans"))
