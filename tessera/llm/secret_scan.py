"""Finding credentials in texts with patterns and a linear-chain model.

Three patterns find the usual forms: a value assigned to a password-like name,
an access key id, and a long hexadecimal run. A linear-chain conditional random
field then tags tokens as the begin of a secret, inside one, or outside, and adds
what it finds beside the patterns' spans.

A chain holds all tokens, ordinary words included, within :data:`AROUND` characters of
anything that may belong to a secret: a password-like name, a digit, a capital after a small
letter, or a sign between letters. A token's features are its shape, length and
alphabet, the tokens beside it, and whether its text looks like code. The best
tags come from Viterbi's algorithm.

The model is trained on at most :data:`CHAINS` chains from a sample of about
:data:`SAMPLE` documents, with the patterns' spans as labels. Each chain is also learnt
without the looks of its tokens, so that context alone can tell secrets of another form.
Every text is then scanned as a whole. NULL counts as an empty text. Without any
training chain that holds a secret, only the patterns apply.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.batches import map_rows
from tessera.session import run_dir
from tessera.sources.tables import overwrite, read_table

KINDS = ("assign", "access", "hex", "model")
SAMPLE = 40_000         # documents looked at for training, picked by a hash
CHAINS = 1500           # chains trained on, at most
CHAIN = 48              # longer chains are left out of the training sample
STEPS = 60              # gradient steps
AROUND = 60             # characters

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
NAMES = ("passw", "secret", "token", "api")     # each name holds one of these
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
NAME = re.compile("passw|secret|token|api_?key|credential|pwd", re.IGNORECASE)
MAYBE = re.compile(rf"(?i:{NAME.pattern})|\d|[a-z][A-Z]|[^\W_][!@#$%^&*+/_~][^\W_]")
TOKEN = re.compile(r"""[^\s"'`=:;,(){}\[\]<>|]+=*""")

OUTSIDE, BEGIN, INSIDE = range(3)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of what the patterns find, sorted."""
    low, found = text.lower(), []
    if any(n in low for n in NAMES):
        found += [(*m.span(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(*m.span(), 1) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(*m.span(), 2) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


def value_spans(text: str, found: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """The secrets themselves in the patterns' spans, without the names they are assigned to."""
    return [(ASSIGN.match(text, start).start(2) if kind == 0 else start, end) for start, end, kind in found]


def chains(text: str) -> list[list[re.Match]]:
    """The tokens around anything that may belong to a secret."""
    found, start, end = [], 0, -1
    for maybe in MAYBE.finditer(text):
        if maybe.start() < end - AROUND:
            continue        # well inside the tokens at hand
        if maybe.start() - AROUND > end:
            if end >= 0:
                found.append((start, end))
            start = maybe.start() - AROUND
        end = maybe.end() + 2 * AROUND
    if end >= 0:
        found.append((start, end))
    out, done = [], 0
    for start, end in found:
        # Whole tokens only.
        start = max(done, start)
        while 0 < start < len(text) and start > done and not text[start - 1].isspace():
            start -= 1
        chain = []
        for token in TOKEN.finditer(text, start):
            if token.start() >= end:
                break
            chain.append(token)
        if chain:
            out.append(chain)
            done = chain[-1].end()
    return out


def described(text: str, chain: list[re.Match]) -> list[list[str]]:
    """What the model knows about each token of a chain; looks come first, then context."""
    code = file_feature(text)
    words = ["", "", *("NAME" if NAME.search(t[0]) else t[0][:16].lower() for t in chain), ""]
    out = []
    for i, token in enumerate(chain):
        between = text[chain[i - 1].end() if i else max(0, token.start() - 3):token.start()]
        sign = "=" if "=" in between or ":" in between else "quote" if "'" in between or '"' in between else "space"
        out.append([*looks(token[0]), "bias", f"file {code}", f"joined {sign}", f"before {words[i + 1]}",
                    f"joined {sign} to {words[i + 1]}", f"earlier {words[i]}", f"after {words[i + 3]}"])
    return out


@lru_cache(1 << 16)
def looks(word: str) -> tuple[str, ...]:
    """Shape, length, alphabet and variety of a token."""
    start = word[:200]
    shape = re.sub(r"(.)\1+", r"\1", "".join(map(sort_of, start)))
    return (f"shape {shape[:8]}", f"length {min(len(word) // 4, 12)}",
            f"alphabet {''.join(sorted(set(shape)))}", f"variety {min(len(set(start)) // 3, 8)}")


def sort_of(char: str) -> str:
    return "9" if char.isdigit() else "A" if char.isupper() else "a" if char.isalpha() else char if char in "-_.+/" else "!"


LOOKS = len(looks(""))


def file_feature(text: str) -> str:
    """How much the text looks like code or settings."""
    marks = sum(map(text.count, "={};"))
    return str(min(3, marks * 200 // (len(text) + 1)))


class Tagger:
    """Weights of the linear-chain model; chains start and end outside."""

    def __init__(self, names: dict[str, int], emit: np.ndarray, step: np.ndarray):
        self.names, self.emit, self.step = names, emit, step

    def tags(self, chain: list[list[str]]) -> list[int]:
        """The best tag of each token (Viterbi)."""
        best, back = self.step[OUTSIDE], []
        for i, token in enumerate(chain):
            if i:
                total = best[:, None] + self.step
                back.append(total.argmax(axis=0))
                best = total.max(axis=0)
            best = best + self.emit[[self.names[f] for f in token if f in self.names]].sum(axis=0)
        tags = [int((best + self.step[:, OUTSIDE]).argmax())]
        for came in reversed(back):
            tags.append(int(came[tags[-1]]))
        return tags[::-1]


def fit(examples: list[tuple[list[list[str]], list[int]]]) -> Tagger | None:
    """Maximum-likelihood weights for tagged chains, with a small penalty on large ones."""
    if not examples:
        return None
    seen = Counter(f for chain, _ in examples for token in chain for f in set(token))
    names = {f: i for i, f in enumerate(sorted(f for f, n in seen.items() if n >= 3 or f == "bias"))}
    size, longest = len(examples), max(len(tags) for _, tags in examples)
    widest = max(len(token) for chain, _ in examples for token in chain)
    known = np.full((size, longest, widest), len(names))    # the last row of weights stays zero
    tagged, there = np.zeros((size, longest), int), np.zeros((size, longest), bool)
    for i, (chain, tags) in enumerate(examples):
        there[i, :len(tags)], tagged[i, :len(tags)] = True, tags
        for j, token in enumerate(chain):
            own = [names[f] for f in token if f in names]
            known[i, j, :len(own)] = own
    emit, step = np.zeros((len(names) + 1, 3)), np.zeros((3, 3))
    step[OUTSIDE, INSIDE] = -20                             # a secret begins with its first token
    emit_past, step_past = np.full_like(emit, 1e-6), np.full_like(step, 1e-6)
    right = np.eye(3)[tagged] * there[..., None]
    known, scores = known[there], np.zeros((size, longest, 3))      # most chains are shorter than the longest
    for _ in range(STEPS):
        scores[there] = emit[known].sum(axis=1)
        moves = np.exp(step)
        # Forward and backward sums, scaled at each token.
        forward, backward = np.ones((size, longest, 3)), np.ones((size, longest, 3))
        own = np.exp(scores - scores.max(axis=2, keepdims=True))
        for j in range(longest):
            at = (forward[:, j - 1] @ moves if j else moves[OUTSIDE]) * own[:, j]
            forward[:, j] = at / at.sum(axis=1, keepdims=True)
        last = there & ~np.pad(there, ((0, 0), (0, 1)))[:, 1:]
        for j in reversed(range(longest)):
            at = (own[:, j + 1] * backward[:, j + 1]) @ moves.T if j + 1 < longest else np.ones((size, 3))
            at = np.where(last[:, j, None], moves[:, OUTSIDE], at)
            backward[:, j] = at / at.sum(axis=1, keepdims=True)
        share = forward * backward
        share *= there[..., None] / share.sum(axis=2, keepdims=True)
        slope = np.zeros_like(emit)
        for tag in range(3):
            slope[:, tag] = np.bincount(known.ravel(), np.repeat((right - share)[there][:, tag], widest), len(emit))
        slope -= 0.01 * emit
        pairs = forward[:, :-1, :, None] * moves * (own * backward)[:, 1:, None, :]
        pairs *= there[:, 1:, None, None] / np.maximum(pairs.sum(axis=(2, 3), keepdims=True), 1e-300)
        turn = np.einsum("njk,njl->kl", right[:, :-1], right[:, 1:]) - pairs.sum(axis=(0, 1))
        turn[OUTSIDE] += (right - share)[:, 0].sum(axis=0)
        turn[:, OUTSIDE] += ((right - share) * last[..., None]).sum(axis=(0, 1))
        turn[OUTSIDE, INSIDE] = 0
        emit_past += slope**2
        step_past += turn**2
        emit += 0.5 * slope / np.sqrt(emit_past)
        emit[-1] = 0
        step += 0.5 * turn / np.sqrt(step_past)
    return Tagger(names, emit, step)


def train(docs: DataFrame, sample: int = SAMPLE) -> Tagger | None:
    """A tagger fitted to chains in about ``sample`` documents, half of them with a secret."""
    share = min(1.0, sample / max(1, docs.count()))
    texts = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).select("text")

    def start():
        def each(text):
            text = text or ""
            values = value_spans(text, pattern_spans(text))
            for chain in chains(text):
                if len(chain) > CHAIN:
                    continue
                tags, last = [], None
                for token in chain:
                    span = next((s for s in values if s[0] < token.end() and token.start() < s[1]), None)
                    tags.append(OUTSIDE if span is None else INSIDE if span == last else BEGIN)
                    last = span
                place = xxh64_intdigest(text[chain[0].start():chain[-1].end()]) >> 1
                yield place, any(tags), described(text, chain), tags
        return each

    found = map_rows(texts, "place bigint, secret boolean, chain array<array<string>>, tags array<int>", start)
    found = overwrite(found, run_dir(docs.sparkSession, "secret-chains"))
    # The chains that come first by a hash of their text: the same ones in every run.
    rows = [r for secret in (True, False) for r in
            found.where(F.col("secret") == secret).orderBy("place").limit(CHAINS // 2).collect()]
    if not any(r.secret for r in rows):
        return None
    return fit([(chain, r.tags) for r in rows for chain in (r.chain, [t[LOOKS:] for t in r.chain])])


def spans(text: str | None, tagger: Tagger | None) -> list[tuple[int, int, int]]:
    """(start, end, index in KINDS) of all secrets in a text, sorted."""
    text = text or ""
    found = pattern_spans(text)
    if tagger is None:
        return found
    more = []
    for chain in chains(text):
        begun = False
        for token, tag in zip(chain, tagger.tags(described(text, chain))):
            if tag == INSIDE and begun:
                more[-1] = (more[-1][0], token.end(), 3)
            elif tag != OUTSIDE:
                more.append((*token.span(), 3))
            begun = tag != OUTSIDE
    taken, at = [], 0           # both lists are sorted
    for start, end, kind in more:
        while at < len(found) and found[at][1] <= start:
            at += 1
        if not any(s < end and start < e for s, e, _ in found[at:at + 4]):
            taken.append((start, end, kind))
    return sorted(found + taken, key=lambda s: (s[0], s[2]))


def find_secrets(docs: DataFrame, tagger: Tagger | None, id_col: str = "doc_id") -> DataFrame:
    """(id, secrets) per row; secrets is an array of (kind, start, end_at), in code points."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)  # bounded by the training sample

    def start():
        tagger = shared.value

        def each(key, text):
            yield key, [{"kind": KINDS[k], "start": s, "end_at": e} for s, e, k in spans(text, tagger)]
        return each

    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(docs.select(id_col, "text"),
                    f"{id_col} {kind}, secrets array<struct<kind:string,start:bigint,end_at:bigint>>", start)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = read_table(spark, folder, "documents")
    listed = "array_join(transform({}, s -> concat(s.kind, ':', s.start, ':', s.end_at)), ',')"
    count = "cast(size(filter(secrets, s -> s.kind = '{}')) as bigint)"
    return find_secrets(docs, train(docs)).select(
        "doc_id", *(F.expr(count.format(k)).alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(F.expr(listed.format("filter(secrets, s -> s.kind != 'model')")), 256).alias("base_sha256"),
        F.expr(listed.format("secrets")).alias("spans"))
