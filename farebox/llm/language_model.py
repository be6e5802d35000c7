"""Language-model scores from a hierarchical Pitman-Yor model.

Every context is a restaurant whose customers are the words that followed it. A customer joins a
table of its word or opens a new one; each new table sends a customer to the parent restaurant.
The context of a word is the word before it, if that is one of the most frequent ones; its parent
is the restaurant of all words with the same ending, where the words after rarer ones sit as well;
the parent of those is the restaurant of all words. Gibbs sampling seats customers anew, and a
word's probability is the average of what the samples predict.

All customers of one word, in whatever restaurant, are seated in one task. What tasks share are
the totals of each restaurant, whose number is bounded: they are summed and sent out between
rounds. Texts are read in blocks. A block sends each distinct pair of context and word once to the
task of the word, and gets its probability back, so that a frequent word or pair costs one entry a
block. Parents stay as they are while their children are seated. The seatings are stored, since
probabilities also need the totals of all tasks.

Defined cases: a null text counts as empty; an empty text is its end alone; a row with a null key
is learnt from; words that no text to learn from holds share the mass of one word.
"""

from __future__ import annotations

import pickle
import random
import zlib
from array import array
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from farebox.llm.common import saved, summed_vectors
from farebox.sources.tables import read_table

END = b""
"""The token after the last word of a text, and the context of the first."""

ENDINGS = 1024
"""Number of restaurants for word endings."""

FEW = 32
"""So many dishes are seated one by one; more of them side by side, a customer of each at a time."""


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


def _ending(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % ENDINGS


def _numbered() -> defaultdict[bytes, int]:
    """Numbers words in the order in which they are first met, after the end."""
    numbers = defaultdict(None, {END: 0})
    numbers.default_factory = numbers.__len__
    return numbers


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in column ``text``: word (binary) and n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def found() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])
            seen.clear()
            return out

        for batch in batches:
            for text in batch.column(0):
                seen.update(_words(text.as_py()))
            if len(seen) > 300_000:
                yield found()
        yield found()

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


# ---------------------------------------------------------------- seating


@dataclass
class Seats:
    """The tables of many dishes: for each, the dish (sorted) and how many customers sit there."""

    dishes: int
    dish: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    size: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def customers(self) -> np.ndarray:
        return np.bincount(self.dish, self.size, self.dishes).astype(np.int64)

    def tables(self) -> np.ndarray:
        return np.bincount(self.dish, minlength=self.dishes)

    def take(self, dishes: np.ndarray) -> Seats:
        """Move the given dishes to seats of their own, numbered in the given (rising) order."""
        taken = np.zeros(self.dishes, bool)
        taken[dishes] = True
        there = taken[self.dish]
        out = Seats(len(dishes), (np.cumsum(taken) - 1)[self.dish[there]], self.size[there])
        self.dish, self.size = self.dish[~there], self.size[~there]
        return out

    def put_back(self, seats: Seats, dishes: np.ndarray) -> None:
        dish = np.concatenate([self.dish, dishes[seats.dish]])
        order = np.argsort(dish, kind="stable")
        self.dish, self.size = dish[order], np.concatenate([self.size, seats.size])[order]

    def leave(self, dishes: np.ndarray, rng: np.random.Generator, customers: np.ndarray | None = None) -> None:
        """One customer of each given dish leaves, each as likely as the other. ``customers`` says how many each has, if known."""
        upto = np.cumsum(self.size)
        first = np.searchsorted(self.dish, dishes)
        below = upto[first] - self.size[first]
        picked = below + (rng.random(len(dishes)) * (self.customers()[dishes] if customers is None else customers)).astype(np.int64)
        self.size[np.searchsorted(upto, picked, "right")] -= 1
        taken = self.size > 0
        self.dish, self.size = self.dish[taken], self.size[taken]

    def join(self, dishes: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> None:
        """One customer of each given dish takes a seat; ``opening`` is the weight of a new table."""
        first, last = np.searchsorted(self.dish, dishes), np.searchsorted(self.dish, dishes, "right")
        upto = np.concatenate([[0], np.cumsum(self.size - discount)])
        draw = rng.random(len(dishes)) * (upto[last] - upto[first] + opening)
        old = (draw < upto[last] - upto[first]) & (last > first)
        at = np.searchsorted(upto, upto[first[old]] + draw[old], "right") - 1
        self.size[np.clip(at, first[old], last[old] - 1)] += 1
        new = dishes[~old]
        if len(new):
            self.dish = np.concatenate([self.dish, new])
            order = np.argsort(self.dish, kind="stable")
            self.dish, self.size = self.dish[order], np.concatenate([self.size, np.ones(len(new), np.int64)])[order]


@dataclass
class Level:
    """Restaurants of one depth: by dish the restaurant, the dish above, and the seats."""

    restaurant: np.ndarray
    above: np.ndarray
    seats: Seats
    discount: float
    strength: float

    def chance(self, totals: np.ndarray, parent: np.ndarray) -> np.ndarray:
        return predictive(self.seats.customers(), self.seats.tables(), totals[:, self.restaurant], parent[self.above], self.discount, self.strength)

    def sample(self, wanted: np.ndarray, totals: np.ndarray, parent: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Bring every dish to ``wanted`` customers, then seat as many anew as it has; its tables."""
        opening = (self.strength + self.discount * totals[1, self.restaurant]) * parent[self.above]
        dishes = np.flatnonzero(self.seats.customers() != wanted)
        while len(dishes):
            seats, goal, weight = self.seats.take(dishes), wanted[dishes], opening[dishes]
            while True:
                gap = goal - seats.customers()
                gone, come = np.flatnonzero(gap < 0), np.flatnonzero(gap > 0)
                if 2 * (len(gone) + len(come)) < len(goal) or not len(goal):
                    break
                seats.leave(gone, rng)
                seats.join(come, weight[come], self.discount, rng)
            self.seats.put_back(seats, dishes)
            dishes = dishes[gap != 0]
        turn, dishes = 0, np.flatnonzero(wanted > 1)
        while len(dishes) > FEW:
            seats, goal, weight, again = self.seats.take(dishes), wanted[dishes], opening[dishes], np.arange(len(dishes))
            while len(again) > FEW and 2 * len(again) >= len(dishes):
                seats.leave(again, rng, goal[again])
                seats.join(again, weight[again], self.discount, rng)
                turn += 1
                again = np.flatnonzero(goal > turn)
            self.seats.put_back(seats, dishes)
            dishes = dishes[again]
        if len(dishes):
            seats = self.seats.take(dishes)
            sizes = [seat_anew(size, weight, self.discount, rng) for size, weight in zip(
                np.split(seats.size, np.searchsorted(seats.dish, np.arange(1, len(dishes)))), opening[dishes].tolist())]
            self.seats.put_back(Seats(len(dishes), np.repeat(np.arange(len(dishes)), [*map(len, sizes)]), np.concatenate(sizes)), dishes)
        return self.seats.tables()


def seat_anew(sizes: np.ndarray, opening: float, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Seat every customer of one dish anew, one after another; the sizes of its tables."""
    # Only sizes are kept, so any order of the customers is as likely as another.
    order = rng.permutation(np.repeat(np.arange(len(sizes), dtype=np.int32), sizes))
    size, seat, empty = sizes.tolist(), array("i", order.tobytes()), []
    draw, span = random.Random(int(rng.integers(1 << 62))).random, opening + len(seat) - 1
    for customer, table in enumerate(seat):
        left = size[table] = size[table] - 1
        if not left:
            empty.append(table)
        # Follow one of the others, or refuse: a table of n is then joined with weight n - discount.
        while (place := draw() * span - opening) >= 0:
            other = int(place)
            chosen = seat[other if other < customer else other + 1]
            if (place - other) * size[chosen] >= discount:
                break
        else:
            if not empty:
                empty.append(len(size))
                size.append(0)
            chosen = empty.pop()
        size[chosen] += 1
        if chosen != table:
            seat[customer] = chosen
    found = np.array(size)
    return found[found > 0]


def predictive(customers, tables, totals, parent, discount: float, strength: float):
    """Chance of a dish given its customers and tables, its restaurant's totals of both, and its parent's chance."""
    return (customers - discount * tables + (strength + discount * totals[1]) * parent) / (strength + totals[0])


@dataclass
class Settings:
    endings: np.ndarray
    """The ending of each frequent word. Contexts are numbered: first these words, then endings."""
    samples: int = 2
    burn_in: int = 2
    discount: float = 0.8
    strength: float = 1.0

    @property
    def contexts(self) -> int:
        return len(self.endings) + ENDINGS

    def ending_of(self, context: np.ndarray) -> np.ndarray:
        """The ending above each context, or the one that it is."""
        frequent = len(self.endings)
        return np.where(context < frequent, self.endings[np.minimum(context, frequent - 1)], context - frequent)


def _squeeze(numbers: np.ndarray) -> bytes:
    """The first bytes of all numbers, then its second ones and so on, which compresses better than number by number."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.dtype.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def _unsqueeze(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def _pack(**arrays: np.ndarray) -> bytes:
    return pickle.dumps({name: (a.dtype.str, a.shape, _squeeze(a)) for name, a in arrays.items()})


def _unpack(data: bytes) -> dict[str, np.ndarray]:
    return {name: _unsqueeze(a, kind).reshape(shape) for name, (kind, shape, a) in pickle.loads(data).items()}


def seat_words(entries: list[dict[str, np.ndarray]], settings: Settings, totals: np.ndarray, seed: int) -> dict[str, np.ndarray]:
    """Seat all customers of some words, given what the blocks counted of them.

    ``totals`` holds customers and tables of every restaurant (frequent words, endings, then the one
    of all words), as last shared or guessed. The result holds the seating of each sample and, as
    ``totals``, what these words add to the restaurants.
    """
    rng, frequent, contexts = np.random.default_rng(seed), len(settings.endings), settings.contexts
    word, where = np.unique(np.concatenate([e["word"] for e in entries]), return_inverse=True)
    pair = np.repeat(where, np.concatenate([e["run"] for e in entries])) * contexts + np.concatenate([e["context"] for e in entries])
    pair, where = np.unique(pair, return_inverse=True)
    count = np.bincount(where, np.concatenate([e["count"] for e in entries])).astype(np.int64)
    pair, count = pair[count > 0], count[count > 0]
    of_word, context = np.divmod(pair, contexts)
    own = context < frequent
    middle, above = np.unique(of_word * ENDINGS + settings.ending_of(context), return_inverse=True)
    direct = np.bincount(above[~own], count[~own], len(middle)).astype(np.int64)
    pair, low_count, above = pair[own], count[own], above[own]
    rules = settings.discount, settings.strength
    low = Level(context[own], above, Seats(len(pair), np.arange(len(pair)), low_count.copy()), *rules)
    mid = Level(frequent + middle % ENDINGS, middle // ENDINGS, Seats(len(middle)), *rules)
    top = Level(np.full(len(word), contexts), np.zeros(len(word), np.int64), Seats(len(word)), *rules)
    states, sums = [], []
    base = np.array([1 / (totals[1, -1] + 1)])
    for turn in range(settings.burn_in + settings.samples):
        top_chance = top.chance(totals, base)
        mid_chance = mid.chance(totals, top_chance)
        low_tables = low.sample(low_count, totals, mid_chance, rng)
        mid_customers = direct + np.bincount(above, low_tables, len(middle)).astype(np.int64)
        mid_tables = _settle(mid, mid_customers, totals, top_chance, settings, rng, turn)
        top_customers = np.bincount(mid.above, mid_tables, len(word)).astype(np.int64)
        top_tables = _settle(top, top_customers, totals, base, settings, rng, turn)
        if turn < settings.burn_in:
            continue
        states.append((low_tables, mid_customers, mid_tables, top_customers, top_tables))
        sums.append(np.stack([
            np.bincount(np.concatenate([low.restaurant, mid.restaurant, top.restaurant]), np.concatenate(parts), contexts + 1)
            for parts in ([low_count, mid_customers, top_customers], [low_tables, mid_tables, top_tables])]))
    names = "low_tables", "mid_customers", "mid_tables", "top_customers", "top_tables"
    learnt = np.bincount(of_word, count, len(word)).astype(np.int64)
    return {"word": word, "learnt": learnt, "low": pair, "low_customers": low_count[None], "middle": middle,
            "totals": np.append(np.stack(sums).ravel(), [learnt.sum(), (learnt > 0).sum()]).astype(np.int32),
            **{n: np.stack([s[i] for s in states]).astype(np.int32) for i, n in enumerate(names)}}


def _settle(level: Level, wanted: np.ndarray, totals: np.ndarray, parent: np.ndarray, settings: Settings, rng: np.random.Generator,
            turn: int) -> np.ndarray:
    """Seat the dishes of an upper level; at first all customers of a dish share one table."""
    if turn == 0:
        some = np.flatnonzero(wanted)
        level.seats.dish, level.seats.size = some, wanted[some].copy()
    return level.sample(wanted, totals, parent, rng)


def pair_seats(model: dict[str, np.ndarray], entry: dict[str, np.ndarray], settings: Settings) -> dict[str, np.ndarray]:
    """What each sample knows of a block's words and pairs: customers and tables at every depth."""
    frequent = len(settings.endings)

    def pick(keys: np.ndarray, wanted: np.ndarray, *names: str) -> dict[str, np.ndarray]:
        if not len(keys):
            return {n: np.zeros((len(model[n]), len(wanted)), np.int32) for n in names}
        place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return {n: np.where(keys[place] == wanted, model[n][:, place], 0).astype(np.int32) for n in names}

    which = np.searchsorted(model["word"], entry["word"])
    word, context = np.repeat(which, entry["run"]), entry["context"]
    return {"seen": model["learnt"][which], "run": entry["run"], "context": context,
            **{n: model[n][:, which] for n in ("top_customers", "top_tables")},
            **pick(model["middle"], word * ENDINGS + settings.ending_of(context), "mid_customers", "mid_tables"),
            **pick(model["low"], word * settings.contexts + np.where(context < frequent, context, -1), "low_customers", "low_tables")}


def pair_chances(seats: dict[str, np.ndarray], settings: Settings, totals: np.ndarray, vocabulary: int) -> np.ndarray:
    """The chance of each pair from ``pair_seats``, averaged over the samples."""
    context, frequent, rules = seats["context"], len(settings.endings), (settings.discount, settings.strength)
    word = np.repeat(np.arange(len(seats["run"])), seats["run"])
    ending, chance = settings.ending_of(context), np.zeros(len(word))
    for s, total in enumerate(totals):
        customers, tables = ({depth: seats[f"{depth}_{what}"][s % len(seats[f"{depth}_{what}"])] for depth in ("top", "mid", "low")} for what in ("customers", "tables"))
        top = predictive(customers["top"], tables["top"], total[:, -1], 1 / (vocabulary + 1), *rules)[word]
        mid = predictive(customers["mid"], tables["mid"], total[:, frequent + ending], top, *rules)
        low = predictive(customers["low"], tables["low"], total[:, context], mid, *rules)
        chance += np.where(context < frequent, low, mid) / len(totals)
    return chance


# ---------------------------------------------------------------- corpus


def read_blocks(docs: DataFrame, frequent: list[bytes], parts: int, tokens: int = 1_000_000) -> DataFrame:
    """Texts (key, learn, text) as numbers of their block's distinct pairs, and each part's share of the pairs.

    A block holds about ``tokens`` tokens. Rows with ``part`` null are texts, the others are entries.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {w: i for i, w in enumerate(frequent)}
        block, keys, learn, texts, numbers = TaskContext.get().partitionId() << 32, [], [], [], _numbered()

        def close() -> Iterator[pa.RecordBatch]:
            nonlocal block
            words = list(numbers)
            code = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
            part = (code % np.uint64(parts)).astype(np.int64)
            order = np.lexsort([code, part])
            rank = np.empty(len(words), np.int64)
            rank[order] = np.arange(len(words))
            context = np.array([known[w] if w in known else len(frequent) + _ending(w) for w in words])
            ids, sizes = np.concatenate(texts), [len(t) for t in texts]
            width = len(frequent) + ENDINGS
            pair, place = np.unique(rank[ids] * width + context[np.append(0, ids[:-1])], return_inverse=True)
            count = np.bincount(place[np.repeat(np.array(learn, bool), sizes)], minlength=len(pair))
            run_of, pair_context = np.bincount(pair // width, minlength=len(words)), (pair % width).astype(np.int32)
            code, part = code[order], part[order]
            cuts, before = np.searchsorted(part, np.arange(parts + 1)), np.append(0, np.cumsum(run_of))
            entries = [(p, _pack(word=_steps(code[a:b] // np.uint64(parts)), run=run_of[a:b].astype(np.int32), context=pair_context[before[a]:before[b]],
                                 count=count[before[a]:before[b]].astype(np.int32)))
                       for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            # A text's sums need its pairs in no order, and sorted ones compress better.
            bodies = [_squeeze(_steps(np.sort(t)).astype(np.int32)) for t in np.split(place, np.cumsum(sizes)[:-1])]
            key = pa.concat_arrays(keys)
            empty = pa.nulls(len(entries), key.type)
            yield pa.RecordBatch.from_arrays([
                pa.array([block] * (len(entries) + len(bodies)), pa.int64()),
                pa.array([p for p, _ in entries] + [None] * len(bodies), pa.int32()),
                pa.concat_arrays([empty, key]), pa.array([None] * len(entries) + learn, pa.bool_()),
                pa.array([e for _, e in entries] + bodies, pa.binary())], ["block", "part", "key", "learn", "data"])
            block += 1
            for kept in (keys, learn, texts, numbers):
                kept.clear()
            numbers[END] = 0

        waiting = 0
        for batch in batches:
            for i in range(batch.num_rows):
                words = _words(batch.column(2)[i].as_py())
                texts.append(np.fromiter(map(numbers.__getitem__, [*words, END]), np.int64, len(words) + 1))
                keys.append(batch.column(0).slice(i, 1))
                learn.append(batch.column(1)[i].as_py())
                waiting += len(words) + 1
                if waiting >= tokens:
                    yield from close()
                    waiting = 0
        if texts:
            yield from close()

    kind = docs.schema["key"].dataType.simpleString()
    return docs.select("key", "learn", "text").mapInArrow(run, f"block long, part int, key {kind}, learn boolean, data binary")


def first_totals(counts: DataFrame, frequent: dict[bytes, int], texts: int, discount: float) -> np.ndarray:
    """Guessed customers and tables of every restaurant: about n ** discount tables for n customers.

    Words after frequent ones come to their ending's restaurant by tables, words after others by themselves.
    """
    own = np.array([texts, *list(frequent.values())[1:]], float)
    least = own[1:].min(initial=np.inf)
    customers = F.when(F.col("n") >= float(least), F.pow("n", F.lit(discount))).otherwise(F.col("n"))
    # A binary word's last three bytes, as for ``_ending``.
    ending = F.crc32(F.unhex(F.expr("right(hex(word), 6)")))
    middle = np.zeros(ENDINGS)
    for r in counts.groupBy((ending % ENDINGS).alias("ending")).agg(F.sum(customers)).collect():
        middle[r[0]] = r[1]
    tables = np.concatenate([own, middle]) ** discount
    return np.stack([np.append(np.concatenate([own, middle]), (middle ** discount).sum()), np.append(tables, counts.count() + 1)])


def _seating(settings: Settings, totals: np.ndarray, seed: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    """Seats the words of one part: what they add to the totals and, in the last round, who sits where.

    That is kept once for each pair that any block asked for; the blocks' own lists become places in it.
    """
    def seat(group: pa.Table) -> pa.Table:
        part, blocks, asked, seating = group.column("part")[0].as_py(), [], [], None
        entries = [_unpack(e.as_py()) for e in group.column("data")]
        for e in entries:
            e["word"] = np.cumsum(e["word"])
        found = seat_words(entries, settings, totals, part * 1000 + seed)
        sums = found.pop("totals").tobytes()
        if last:
            words = [np.searchsorted(found["word"], e["word"]) for e in entries]
            wanted = [np.repeat(w, e["run"]) * settings.contexts + e["context"] for w, e in zip(words, entries)]
            pairs = np.unique(np.concatenate(wanted))
            of_word, context = np.divmod(pairs, settings.contexts)
            everything = {"word": found["word"], "run": np.bincount(of_word, minlength=len(found["word"])), "context": context}
            seating, blocks = _pack(**pair_seats(found, everything, settings)), group.column("block").to_pylist()
            asked = [_pack(word=_steps(w), run=e["run"], pair=_steps(np.searchsorted(pairs, p))) for w, e, p in zip(words, entries, wanted)]
        return pa.table({"part": pa.array([part], pa.int32()), "totals": pa.array([sums], pa.binary()), "seating": pa.array([seating], pa.binary()),
                         "blocks": pa.array([blocks], pa.list_(pa.int64())), "asked": pa.array([asked], pa.list_(pa.binary()))})

    return seat


def _steps(rising: np.ndarray) -> np.ndarray:
    """Differences between rising numbers, which compress better; ``cumsum`` gives the numbers back."""
    return np.diff(rising, prepend=rising.dtype.type(0))


def _answers(settings: Settings, totals: np.ndarray, vocabulary: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Tells each block how often its words of a part were learnt, and the log10 chance of its pairs."""
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, seating, blocks, asked = (column[row] for column in batch.columns)
                seats = _unpack(seating.as_py())
                chances = np.log10(pair_chances(seats, settings, totals, vocabulary)).astype(np.float32)
                answers = []
                for data in asked:
                    e = _unpack(data.as_py())
                    answers.append(_pack(seen=seats["seen"][np.cumsum(e["word"])], run=e["run"], score=chances[np.cumsum(e["pair"])]))
                yield pa.RecordBatch.from_arrays([blocks.values, pa.array([part.as_py()] * len(answers), pa.int32()), pa.array(answers, pa.binary())],
                                                 ["block", "part", "answer"])

    return answer


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", most_contexts: int = 65_536,
                part_tokens: int = 1_000_000, rounds: int = 1) -> DataFrame:
    """Log10 probability of every text under a model learnt from the rows where ``learn`` holds.

    Returns key, learn, n_tokens, n_known (tokens that were learnt), train_tokens, ``base_score`` (word
    counts with one added) and ``score``. ``most_contexts`` bounds the words with a restaurant of their
    own. Tasks seat the words of about ``part_tokens`` tokens, and share totals ``rounds`` times.
    """
    plain = docs.select(F.col(key).alias("key"), F.coalesce(learn, F.lit(True)).alias("learn"), F.col(text).alias("text"))
    counts = saved(word_counts(plain.where("learn")), "language-model")
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = {END: 0} | {bytes(r[0]): r[1] for r in counts.orderBy(F.desc("n"), "word").limit(most_contexts - 1).collect()}
    settings, parts = Settings(np.array([_ending(w) for w in frequent])), size // part_tokens + 4
    blocks = saved(read_blocks(plain, list(frequent), parts), "language-model")
    entries = blocks.where("part IS NOT NULL").select("block", "part", "data")
    shape = 2, settings.contexts + 1
    given = first_totals(counts, frequent, plain.where("learn").count(), settings.discount)
    learnt = vocabulary = shared = None
    for turn in range(rounds):
        seated = saved(entries.repartition(parts, "part").groupBy("part").applyInArrow(
            _seating(settings, given, turn, turn == rounds - 1),
            "part int, totals binary, seating binary, blocks array<long>, asked array<binary>"), "language-model")
        sums = summed_vectors(seated, "totals", np.int32)
        if sums is None:
            break
        shared, (learnt, vocabulary) = sums[:-2].reshape(-1, *shape), sums[-2:]
        # The last totals are kept by sample; earlier rounds go on from their mean.
        given = shared.mean(axis=0)

    def total(texts: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("part")
        parts_ = [_unpack(a.as_py()) for a in found.column("answer")]
        seen = np.concatenate([np.repeat(a["seen"], a["run"]) for a in parts_])
        score = np.concatenate([a["score"] for a in parts_]).astype(float)
        base = np.log10((seen + 1) / (learnt + vocabulary + 1))
        rows = [np.cumsum(_unsqueeze(t.as_py(), "<i4")) for t in texts.column("data")]
        return pa.table({
            "key": texts.column("key"), "learn": texts.column("learn"), "n_tokens": pa.array([len(r) for r in rows], pa.int64()),
            "n_known": pa.array([int((seen[r] > 0).sum()) for r in rows], pa.int64()),
            "train_tokens": pa.array([int(learnt)] * len(rows), pa.int64()),
            "base_score": pa.array([float(base[r].sum()) for r in rows], pa.float64()),
            "score": pa.array([float(score[r].sum()) for r in rows], pa.float64())})

    kind = plain.schema["key"].dataType.simpleString()
    texts = blocks.where("part IS NULL").select("block", "key", "learn", "data")
    answers = seated.select("part", "seating", "blocks", "asked").mapInArrow(
        _answers(settings, shared, vocabulary), "block long, part int, answer binary")
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        total, f"key {kind}, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    ).withColumnRenamed("key", key)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a model that leaves a seventh of the documents out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(read_table(spark, folder, "documents", ["doc_id", "text"]), ~held_out).select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
