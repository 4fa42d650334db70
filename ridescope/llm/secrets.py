"""Credentials in texts: fixed rules, and a character convolutional network for what rules miss.

The rules find assignments to password-like names, access keys and long hexadecimal strings. Every
other string that is long enough for a credential is a candidate beside them. The network reads a candidate
with the characters around it, a long one in overlapping windows. It starts from a few labelled windows, then learns from all findings and from every other
window that it does not clearly tell from them. It accepts candidates from a threshold that keeps a stated share of all labelled secrets.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.functions.quantiles import exact_quantiles
from ridescope.llm.common import documents, map_batches, only
from ridescope.llm.shingles import mix
from ridescope.session import cut_lineage

KINDS = ("assign", "access", "hex", "model")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: As long as the shortest value that the rule for assignments takes.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_.@=-]{6,}")

#: Characters before a window, in it and after it that the network reads; how far apart the windows of a candidate start.
BEFORE, WITHIN, AFTER, STEP = 32, 32, 16, 16
#: Labelled windows of each class to start from.
SAMPLE_ROWS = 3000
#: Windows that one task learns from at a time, and how often the tasks' networks are averaged.
LESSON_ROWS, ROUNDS = 50_000, 2
#: Other windows with a response above this are learned from: about one in eight of such a response would be a secret.
UNSURE = -2.0
#: Share of the labelled secrets that the threshold must let through.
RECALL = 0.99
#: Characters whose responses are held at a time.
SPAN = 8192

_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789=:\"'/+-_.,@#"
_CODES = np.full(128, len(_ALPHABET) + 1, np.uint8)
_CODES[[ord(c) for c in _ALPHABET]] = np.arange(1, len(_ALPHABET) + 1)
_CODES[32] = 0
#: Whether a code's character can be part of a candidate.
_PART = np.array([False, *(bool(re.match("[A-Za-z0-9+/_.@=-]", c)) for c in _ALPHABET), False])
_HASH = np.random.default_rng(3).integers(0, 1 << 63, (BEFORE + WITHIN + AFTER) // 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of what the rules find, in code points; per kind leftmost first, without overlap."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if m.end() - m.start(1) >= 6]
    found += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[0], x[2]))


def candidates(text: str) -> list[tuple[int, int]]:
    """(start, end) of every string of six characters or more: keys, but also addresses, numbers and words."""
    return [m.span() for m in _CANDIDATE.finditer(text)]


def snippet(text: str, start: int, end: int) -> str:
    """What the network reads of a window: the characters before it, those of the candidate in it, and those after it."""
    stop = min(end, start + WITHIN)
    return text[max(0, start - BEFORE):start].rjust(BEFORE) + text[start:stop].ljust(WITHIN) + text[stop:stop + AFTER].ljust(AFTER)


def encode(snippets: list[str]) -> np.ndarray:
    """Snippets as rows of character codes."""
    points = np.frombuffer("".join(snippets).encode("utf-32-le", "surrogatepass"), np.uint32)
    return _CODES[np.minimum(points, 127)].reshape(-1, BEFORE + WITHIN + AFTER)


def lay_out(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The character codes of texts one after another, with blanks around each, and where each text starts."""
    gap = " " * BEFORE
    points = np.frombuffer((gap + gap.join(texts) + 2 * gap).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + BEFORE
    return _CODES[np.minimum(points, 127)], BEFORE + np.cumsum(sizes) - sizes


def runs_of_candidates(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all candidates in texts that are laid out."""
    inside = _PART[codes]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    long = edges[1::2] - edges[::2] >= 6
    return edges[::2][long], edges[1::2][long]


def windows(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows that cover each candidate: its number, where the window starts and where it stops."""
    counts = np.maximum(-(-(ends - starts + STEP - WITHIN) // STEP), 1)
    owner = np.repeat(np.arange(len(starts)), counts)
    at = starts[owner] + STEP * (np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner])
    return owner, at, np.minimum(ends[owner], at + WITHIN)


def snippets(codes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """What the network reads of windows in texts that are laid out, as `encode` gives it."""
    view = np.lib.stride_tricks.sliding_window_view
    out = np.concatenate([view(codes, BEFORE + WITHIN)[starts - BEFORE], view(codes, AFTER)[stops]], axis=1)
    out[:, BEFORE:BEFORE + WITHIN][np.arange(WITHIN) >= (stops - starts)[:, None]] = 0
    return out


@dataclass
class CharacterNetwork:
    """Embedding, one convolution, the strongest response before, within and after the window, a logistic unit.

    A run of characters counts for the part that holds all of it.
    """

    embedding: np.ndarray
    kernels: np.ndarray
    offsets: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    WIDTH = 5

    def tables(self) -> np.ndarray:
        """What each character adds to the response of each kernel at each of its places."""
        return np.einsum("cs,wsk->wck", self.embedding, self.kernels.reshape(self.WIDTH, self.embedding.shape[1], -1)).astype(np.float32)

    def responses(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[slice]]:
        """The runs of characters, the response of each kernel to each, and which runs belong to which part."""
        runs = np.lib.stride_tricks.sliding_window_view(codes, self.WIDTH, axis=1)
        tables = self.tables()
        response = tables[0].take(runs[..., 0], axis=0) + self.offsets.astype(np.float32)
        for place in range(1, self.WIDTH):
            response += tables[place].take(runs[..., place], axis=0)
        sizes = _PART[codes[:, BEFORE:BEFORE + WITHIN]].sum(axis=1)
        response[:, BEFORE:BEFORE + WITHIN][np.arange(WITHIN) > (sizes - self.WIDTH)[:, None]] = -np.inf
        edges = (0, BEFORE, BEFORE + WITHIN, BEFORE + WITHIN + AFTER)
        return runs, response, [slice(a, b - self.WIDTH + 1) for a, b in zip(edges, edges[1:])]

    def pooled(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The runs of characters, the strongest response of each kernel in each part, and where it was."""
        runs, response, parts = self.responses(codes)
        where = np.stack([response[:, part].argmax(axis=1) + part.start for part in parts], axis=1)
        return runs, np.take_along_axis(response, where.reshape(len(codes), -1, response.shape[2]), axis=1), where

    def logits(self, codes: np.ndarray) -> np.ndarray:
        found = [np.full(0, self.bias[0])]
        for at in range(0, len(codes), 256):
            _, response, parts = self.responses(codes[at:at + 256])
            strongest = np.concatenate([response[:, part].max(axis=1) for part in parts], axis=1)
            found.append(np.maximum(strongest, 0) @ self.output + self.bias)
        return np.concatenate(found)

    def text_logits(self, codes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """The logits of windows, sorted by start, in texts that are laid out. Each character is convolved once for all windows."""
        found = [np.full(0, self.bias[0])]
        tables = self.tables()
        # Two characters are looked up at a time.
        front, middle = ((tables[i][:, None] + tables[i + 1]).reshape(-1, len(self.offsets)) for i in (0, 2))
        last = tables[4] + self.offsets.astype(np.float32)
        edges = np.searchsorted(starts, np.arange(0, len(codes) + SPAN, SPAN))
        for a, b in zip(edges, edges[1:]):
            if a == b:
                continue
            first = starts[a] - BEFORE
            part = codes[first:stops[a:b].max() + AFTER].astype(np.intp)
            # strongest[i] holds the strongest of 2 ** i responses from each place on.
            pairs = part[:-1] * len(last) + part[1:]
            response = front.take(pairs[:-3], axis=0)
            response += middle.take(pairs[2:-1], axis=0)
            response += last.take(part[4:], axis=0)
            strongest = [response]
            for step in (1, 2, 4, 8):
                strongest.append(np.maximum(strongest[-1][:-step], strongest[-1][step:]))
            begin, end = starts[a:b] - first, stops[a:b] - first

            def among(places: np.ndarray, size: int | np.ndarray, level: int) -> np.ndarray:
                return np.maximum(strongest[level].take(places, axis=0), strongest[level].take(places + size - (1 << level), axis=0))

            within = np.empty((b - a, len(self.offsets)), np.float32)
            sizes = end - begin - self.WIDTH + 1
            levels = np.frexp(sizes)[1] - 1
            for level in range(5):
                rows = np.flatnonzero(levels == level)
                within[rows] = among(begin[rows], sizes[rows], level)
            pooled = np.concatenate([among(begin - BEFORE, BEFORE - self.WIDTH + 1, 4), within, among(end, AFTER - self.WIDTH + 1, 3)], axis=1)
            found.append(np.maximum(pooled, 0) @ self.output + self.bias)
        return np.concatenate(found)

    def likelihood(self, logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * logits + self.shift, -30, 30)))

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        return self.likelihood(self.logits(codes))


def train(net: CharacterNetwork, codes: np.ndarray, secret: np.ndarray, steps: int, random: np.random.Generator, rate: float = 0.01) -> None:
    """Change the network by `steps` batches with as many secrets as others, each class in turn from its first row to its last.

    Half of the secrets lose the characters in front of them, so that the network also learns what a secret itself looks like.
    """
    size = net.embedding.shape[1]
    values = [net.embedding, net.kernels, net.offsets, net.output, net.bias]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    rows_of = [np.resize(random.permutation(np.flatnonzero(secret == label)), (steps, 64)) for label in (0, 1)]
    for step in range(1, steps + 1):
        rows = np.concatenate([rows[step - 1] for rows in rows_of])
        batch, wanted = codes[rows].copy(), secret[rows]
        batch[64:96, :BEFORE] = 0
        runs, strongest, where = net.pooled(batch)
        hidden = np.maximum(strongest, 0).reshape(len(rows), -1)
        error = (1 / (1 + np.exp(-np.clip(hidden @ net.output + net.bias, -30, 30))) - wanted) / len(rows)
        back = (error[:, None] * net.output).reshape(strongest.shape) * (strongest > 0)
        seen = runs[np.arange(len(rows))[:, None, None], where]
        vectors = net.embedding[seen].reshape(*seen.shape[:3], -1)
        slopes = [np.zeros_like(net.embedding), np.einsum("nhk,nhkc->ck", back, vectors), back.sum(axis=(0, 1)), error @ hidden, error.sum(keepdims=True)]
        to_input = (back[..., None] * net.kernels.T).reshape(*seen.shape, size)
        np.add.at(slopes[0], seen.ravel(), to_input.reshape(-1, size))
        for value, slope, mean, square in zip(values, slopes, means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope ** 2 - square)
            value -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)


def fit(codes: np.ndarray, secret: np.ndarray, recall: float = RECALL, steps: int = 500, kernels: int = 16, size: int = 8) -> CharacterNetwork | None:
    """Train on three quarters of the labelled findings; calibrate and set the threshold on the rest. None if either part lacks a class.
    """
    random = np.random.default_rng(0)
    aside = np.arange(len(secret)) % 4 == 0
    if any(len(np.unique(secret[part])) < 2 for part in (aside, ~aside)):
        return None
    net = CharacterNetwork(random.normal(0, 0.3, (len(_ALPHABET) + 2, size)), random.normal(0, 0.2, (CharacterNetwork.WIDTH * size, kernels)),
                           np.zeros(kernels), random.normal(0, 0.2, 3 * kernels), np.zeros(1))
    train(net, codes[~aside], secret[~aside], steps, random)
    logits, wanted = net.logits(codes[aside]), secret[aside]
    scale = logits.std() + 1e-6
    for _ in range(500):
        gap = 1 / (1 + np.exp(-np.clip(net.slope * logits + net.shift, -30, 30))) - wanted
        net.slope, net.shift = net.slope - 0.5 * float((gap * logits).mean()) / scale ** 2, net.shift - 0.5 * float(gap.mean())
    # What no rule finds has no telling name in front, so the share must hold without one too.
    named = codes[aside][wanted == 1]
    bare = named.copy()
    bare[:, :BEFORE] = 0
    net.threshold = min(float(np.quantile(net.probabilities(x), 1 - recall, method="lower")) for x in (named, bare))
    return net


def _ruled(rules: list[list[tuple[int, int, int]]], offsets: np.ndarray) -> np.ndarray:
    """Starts and ends of the rules' findings in texts that are laid out."""
    return np.array([(at + start, at + end) for at, spans in zip(offsets.tolist(), rules) for start, end, _ in spans], np.int64).reshape(-1, 2)


def _touched(starts: np.ndarray, ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which ranges have a character in common with one of the spans, which are sorted by start."""
    if not len(spans):
        return np.zeros(len(starts), bool)
    first = np.searchsorted(np.maximum.accumulate(spans[:, 1]), starts, side="right")
    return np.append(spans[:, 0], np.iinfo(np.int64).max)[first] < ends


def _labelled(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The codes of a batch of texts, its windows, and which of them a rule's finding touches."""
    texts = [text or "" for text in batch["text"].to_pylist()]
    codes, offsets = lay_out(texts)
    _, starts, stops = windows(*runs_of_candidates(codes))
    return codes, starts, stops, _touched(starts, stops, _ruled([rule_spans(text) for text in texts], offsets))


def _places(codes: np.ndarray) -> np.ndarray:
    """A hash of each snippet."""
    return (mix((np.ascontiguousarray(codes).view(np.uint64) * _HASH).sum(axis=1, dtype=np.uint64)) >> np.uint64(1)).astype(np.int64)


def _rows(codes: np.ndarray, secret: np.ndarray) -> dict:
    """Snippets with their labels and hashes, as columns."""
    return {"label": pa.array(secret.astype(np.int32)), "place": pa.array(_places(codes)), "snippet": pa.array([row.tobytes() for row in codes], pa.binary())}


def _arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer(b"".join(table["snippet"].to_pylist()), np.uint8).reshape(-1, BEFORE + WITHIN + AFTER)
    return codes, table["label"].to_numpy().astype(float)


_LESSON = "label int, place bigint, snippet binary"


def learn(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, lesson_rows: int = LESSON_ROWS) -> CharacterNetwork | None:
    """Learn from all windows of all texts; those that a rule's finding touches are the secrets.

    A first network is fitted on at most `sample_rows` windows of each class, picked by hash. If there are more, it
    reads every window, and all secrets and all others that it is not sure about become lessons. Tasks train on
    shares of these, and their networks are averaged. The threshold comes from all secrets.
    """
    def first(batch: pa.RecordBatch) -> dict:
        codes, starts, stops, secret = _labelled(batch)
        found = snippets(codes, starts, stops)
        places = _places(found)
        picked = np.concatenate([rows[np.unique(places[rows], return_index=True)[1][:sample_rows]] for rows in map(np.flatnonzero, (~secret, secret))])
        return _rows(found[picked], secret[picked])

    rows = cut_lineage(map_batches(only(docs, "text"), first, _LESSON).distinct())
    picked = [rows.where(F.col("label") == label).orderBy("place", "snippet").limit(sample_rows) for label in (0, 1)]
    sample = picked[0].union(picked[1]).toArrow().sort_by([("place", "ascending"), ("snippet", "ascending"), ("label", "ascending")])
    codes, secret = _arrays(sample)
    net = fit(codes, secret) if len(secret) else None
    if net is None or max((secret == label).sum() for label in (0, 1)) < sample_rows:
        return net
    return _taught(net, docs, codes[secret == 0], lesson_rows)


def _taught(net: CharacterNetwork, docs: DataFrame, ordinary: np.ndarray, lesson_rows: int) -> CharacterNetwork:
    """The network after lessons from all texts. Each task also sees the `ordinary` windows, so that it does not forget them."""
    def unsure(batch: pa.RecordBatch) -> dict:
        codes, starts, stops, secret = _labelled(batch)
        rows = np.flatnonzero(secret | (net.text_logits(codes, starts, stops) > UNSURE))
        return _rows(snippets(codes, starts[rows], stops[rows]), secret[rows])

    lessons = cut_lineage(map_batches(only(docs, "text"), unsure, _LESSON).distinct())
    shares = -(-lessons.count() // lesson_rows)
    names = ("embedding", "kernels", "offsets", "output", "bias")

    def lesson(table: pa.Table) -> pa.Table:
        codes, secret = _arrays(table.sort_by([("place", "ascending"), ("snippet", "ascending"), ("label", "ascending")]))
        own = replace(net, **{name: getattr(net, name).copy() for name in names})
        if secret.any():
            codes, secret = np.concatenate([codes, ordinary]), np.concatenate([secret, np.zeros(len(ordinary))])
            steps = -(-int(max(secret.sum(), (1 - secret).sum())) // 64)
            train(own, codes, secret, steps, np.random.default_rng(turn), rate=0.002)
        return pa.table({"share": table["share"][:1], "weights": pa.array([np.concatenate([getattr(own, name).ravel() for name in names])], pa.list_(pa.float64()))})

    for turn in range(ROUNDS):
        taught = lessons.withColumn("share", F.pmod("place", F.lit(shares))).groupBy("share").applyInArrow(lesson, "share bigint, weights array<double>")
        weights = np.mean([row.weights for row in sorted(taught.collect(), key=lambda row: row.share)], axis=0)
        parts = np.split(weights, np.cumsum([getattr(net, name).size for name in names])[:-1])
        net = replace(net, **{name: part.reshape(getattr(net, name).shape) for name, part in zip(names, parts)})

    def scores(batch: pa.RecordBatch) -> dict:
        codes, _ = _arrays(pa.Table.from_batches([batch]))
        bare = codes.copy()
        bare[:, :BEFORE] = 0
        return {"named": pa.array(np.repeat([True, False], len(codes))), "value": pa.array(np.concatenate([net.probabilities(codes), net.probabilities(bare)]))}

    scored = cut_lineage(map_batches(lessons.where("label = 1"), scores, "named boolean, value double"))
    return replace(net, threshold=min(row.quantiles[0] for row in exact_quantiles(scored, ["named"], [1 - RECALL]).collect()))


def _all_spans(texts: list[str], net: CharacterNetwork | None) -> list[list[tuple[int, int, int]]]:
    """For each text, (start, end, kind) of the rules' findings and of the candidates with a window that the network accepts."""
    found = [rule_spans(text) for text in texts]
    if net is None:
        return found
    codes, offsets = lay_out(texts)
    starts, ends = runs_of_candidates(codes)
    free = ~_touched(starts, ends, _ruled(found, offsets))
    starts, ends = starts[free], ends[free]
    owner, at, stops = windows(starts, ends)
    accepted = np.unique(owner[net.likelihood(net.text_logits(codes, at, stops)) >= net.threshold])
    of = np.searchsorted(offsets, starts[accepted], side="right") - 1
    for text, start, end in zip(of.tolist(), (starts[accepted] - offsets[of]).tolist(), (ends[accepted] - offsets[of]).tolist()):
        found[text].append((start, end, 3))
    return [sorted(spans, key=lambda s: (s[0], s[2])) for spans in found]


def _spans(text: str, net: CharacterNetwork | None) -> list[tuple[int, int, int]]:
    return _all_spans([text], net)[0]


def secret_spans(docs: DataFrame) -> DataFrame:
    """Spans of credentials in every row, as starts, ends and kinds (places in KINDS), sorted by start, then kind.

    `docs` needs doc_id and text; a null text counts as empty. What the rules find always stays. The
    network, trained on the findings of these rows with the rules' verdicts as labels, adds candidates
    that no rule touches. Without findings of both classes it adds none.
    """
    net = learn(docs)

    def work(batch: pa.RecordBatch) -> dict:
        spans = _all_spans([text or "" for text in batch["text"].to_pylist()], net)
        return {"doc_id": batch["doc_id"]} | {name: pa.array([[s[i] for s in x] for x in spans], pa.list_(pa.int32()))
                                              for i, name in enumerate(("starts", "ends", "kinds"))}

    return map_batches(only(docs, "doc_id", "text"), work, "doc_id bigint, starts array<int>, ends array<int>, kinds array<int>")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials in every document: counts by rule, and all spans as kind:start:end."""
    spans = secret_spans(documents(spark, data_dir)).withColumn("spans", F.arrays_zip("starts", "ends", "kinds"))
    names = F.array(*map(F.lit, KINDS))

    def joined(x):
        return F.array_join(F.transform(x, lambda s: F.concat_ws(":", F.get(names, s["kinds"]), s["starts"], s["ends"])), ",")

    def count(kind):
        return F.size(F.filter("kinds", lambda k: k == kind)).cast("bigint").alias(f"n_{KINDS[kind]}")

    return spans.select("doc_id", *map(count, range(3)), F.sha2(joined(F.filter("spans", lambda s: s["kinds"] < 3)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))




def without_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """All rows and columns of `docs`, with every credential in `text` replaced by `mark`.

    Overlapping spans are masked as one. n_chars, if there is such a column, is counted anew where the
    text changes. The network is trained on the findings of these rows. Null texts stay null.
    """
    net = learn(docs)

    def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
        parts, at = [], 0
        for start, end, _ in spans:
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def run(batches):
        for batch in batches:
            texts = batch["text"].to_pylist()
            spans = _all_spans([text or "" for text in texts], net)
            new = [None if text is None else masked(text, found) for text, found in zip(texts, spans)]
            place = batch.schema.get_field_index("text")
            out = batch.set_column(place, batch.schema.field(place), pa.array(new, batch.schema.field(place).type))
            if "n_chars" in out.schema.names:
                place = out.schema.get_field_index("n_chars")
                kind = out.schema.field(place)
                counts = [n if a == b else len(b) for n, a, b in zip(out["n_chars"].to_pylist(), texts, new)]
                out = out.set_column(place, kind, pa.array(counts, kind.type))
            yield out

    return docs.mapInArrow(run, docs.schema)
