"""Secrets in texts: passwords, access keys and other credentials.

Three patterns find the plain cases. Beyond them, every candidate token is
scored by probabilistic automata, one per credential format. An automaton is
inferred from labelled examples: they form a prefix tree, whose states are
merged where their continuations agree statistically.
"""

from __future__ import annotations

import base64
import json
import math
import random
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, the group whose length counts, and its least length.
BASE = [
    ("assign", re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
]
#: The same as "hex", found faster: a run of that length begins where any run does.
LONG_HEX = re.compile(r"[0-9a-f]{24,}")

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]*[0-9])(?=[0-9+/_.=-]*[A-Za-z])[A-Za-z0-9+/_.=-]{16,}")
#: Where a credential in such a run can begin or end, beside the run's own ends.
SEPARATORS = "+/_.=-"
LEAST_LENGTH = 16

UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Published credential formats: parts of a fixed beginning, the alphabet after it and the lengths of that.
FORMATS = {
    "cloud_key": [("AKIA", UPPER + DIGITS[2:8], (16,))],
    "code_host": [("ghp_", UPPER + LOWER + DIGITS, (36,))],
    "payments": [("sk_live_", UPPER + LOWER + DIGITS, (24,))],
    "chat_bot": [("xoxb-", DIGITS, (10, 11, 12, 13)), ("-", DIGITS, (10, 11, 12, 13)), ("-", UPPER + LOWER + DIGITS, (24,))],
    "digest": [("", "0123456789abcdef", (32, 40, 64))],
}
#: Signature algorithms of JSON web tokens and the bytes of their signatures.
SIGNATURES = {f"{family}{bits}": size or bits // 8 for family, size in (("HS", 0), ("RS", 256), ("PS", 256)) for bits in (256, 384, 512)}
SIGNATURES |= {"ES256": 64, "ES384": 96, "ES512": 132, "EdDSA": 64}


def web_token(draw: random.Random) -> str:
    """A made-up JSON web token: header, payload and signature in base64url, with dots between."""
    text = lambda alphabet, least, most: "".join(draw.choices(alphabet, k=draw.randint(least, most)))
    word = lambda: text(LOWER, 3, 12)
    number = lambda: draw.randint(10**9, 2 * 10**9)
    mark = lambda: text(draw.choice([LOWER, DIGITS, DIGITS + "abcdef", UPPER + LOWER + DIGITS + "-_"]), 2, 40)
    values = [number, number, word, mark, lambda: f"{word().title()} {word().title()}", lambda: f"https://{word()}.com/"]
    algorithm = draw.choice(list(SIGNATURES))
    header = [("alg", algorithm), *draw.sample([("typ", "JWT"), ("kid", mark()), (word(), mark())], draw.randint(0, 3))]
    payload = {word(): draw.choice(values)() for _ in range(draw.randint(1, 8))}
    parts = [json.dumps(part, separators=(",", ":")).encode() for part in (dict(draw.sample(header, len(header))), payload)]
    parts.append(draw.randbytes(SIGNATURES[algorithm]))
    return ".".join(base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts)


def labelled_examples(per_format: int = 400, seed: int = 1) -> list[tuple[str, str]]:
    """(format, credential) pairs made up after the published formats."""
    draw = random.Random(seed)
    made = [
        (name, "".join(start + "".join(draw.choices(alphabet, k=draw.choice(lengths))) for start, alphabet, lengths in parts))
        for name, parts in FORMATS.items()
        for _ in range(per_format)
    ]
    return made + [("web_token", web_token(draw)) for _ in range(per_format)]


#: Classes are digits, which no character read as it is can be taken for.
CLASSES = str.maketrans(UPPER + LOWER + DIGITS, "3" * 26 + "1" * 6 + "2" * 20 + "0" * 10)


def symbols(token: str) -> str:
    """What the automata read: the first three characters, if they hold no
    digit, as they are, then each character's class. All web tokens share
    those three; the fourth depends on the order of the header's fields."""
    head = token[:3] if not any(c.isdigit() for c in token[:3]) else ""
    return head + token[len(head) :].translate(CLASSES)


class Automaton:
    """A probabilistic automaton inferred by merging prefix-tree states."""

    def __init__(self, strings: list[str], confidence: float = 0.005):
        self.next: list[dict[str, int]] = [{}]
        self.uses: list[dict[str, int]] = [{}]
        for s in strings:
            at = 0
            for c in [*s, ""]:
                self.uses[at][c] = self.uses[at].get(c, 0) + 1
                if c:
                    if c not in self.next[at]:
                        self.next[at][c] = len(self.next)
                        self.next.append({})
                        self.uses.append({})
                    at = self.next[at][c]
        self.slack = math.sqrt(0.5 * math.log(2 / confidence))
        kept, fringe = [0], sorted(self.next[0].items())
        fringe = [(0, c, t) for c, t in fringe]
        while fringe:
            source, c, state = fringe.pop(0)
            # Nothing is merged into the first state, so every credential keeps its fixed beginning.
            for target in kept[1:]:
                if self._alike(target, state):
                    self.next[source][c] = target
                    self._fold(target, state)
                    break
            else:
                kept.append(state)
            fringe = [(s, c, t) for s in kept for c, t in sorted(self.next[s].items()) if t not in kept]

    def _alike(self, a: int, b: int) -> bool:
        """Whether all continuations of two states have compatible shares."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = sum(self.uses[a].values()), sum(self.uses[b].values())
            if not n or not m:
                continue
            most = self.slack * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            for c in self.uses[a].keys() | self.uses[b].keys():
                if abs(self.uses[a].get(c, 0) / n - self.uses[b].get(c, 0) / m) > most:
                    return False
            pairs += [(self.next[a][c], t) for c, t in self.next[b].items() if c in self.next[a]]
        return True

    def _fold(self, target: int, state: int) -> None:
        """Add the tree below ``state`` to ``target``."""
        pairs = [(target, state)]
        while pairs:
            a, b = pairs.pop()
            for c, n in self.uses[b].items():
                self.uses[a][c] = self.uses[a].get(c, 0) + n
            for c, t in self.next[b].items():
                if c in self.next[a]:
                    pairs.append((self.next[a][c], t))
                else:
                    self.next[a][c] = t

    def score(self, s: str) -> float:
        """Mean log-likelihood of a symbol; minus infinity if the automaton has no such path."""
        at, total = 0, 0.0
        for c in [*s, ""]:
            n = self.uses[at].get(c, 0)
            if not n:
                return -math.inf
            total += math.log(n / sum(self.uses[at].values()))
            at = self.next[at].get(c, 0)
        return total / (len(s) + 1)

    def step(self, at: int, c: str) -> float:
        """Log-likelihood of ``c``, or of the end if empty, in a state."""
        n = self.uses[at].get(c, 0)
        return math.log(n / sum(self.uses[at].values())) if n else -math.inf


class Reader:
    """Finds where credentials of one format end in a run of characters.

    A credential scores at least ``least`` in the mean just when its symbols'
    log-likelihoods, each less ``least``, add up to zero or more. So what the
    rest of the run can still add depends only on the place and the state, and
    is worked out once for all beginnings: a long run takes linear time.
    """

    def __init__(self, automaton: Automaton, least: float, run: str, ends: set[int]):
        self.automaton, self.least, self.run, self.ends = automaton, least, run, ends
        self.classes = run.translate(CLASSES)
        self.gains: dict[tuple[int, str], float] = {}
        self.prospects: dict[tuple[int, int], float] = {}

    def gain(self, at: int, c: str) -> float:
        if (at, c) not in self.gains:
            self.gains[at, c] = self.automaton.step(at, c) - self.least
        return self.gains[at, c]

    def prospect(self, place: int, at: int) -> float:
        """The most that the run from ``place`` on can add, up to any end."""
        way, most = [], -math.inf
        while (place, at) not in self.prospects:
            way.append((place, at))
            c = self.classes[place : place + 1]
            if not c or self.gain(at, c) == -math.inf:
                break
            place, at = place + 1, self.automaton.next[at][c]
        else:
            most = self.prospects[place, at]
        for place, at in reversed(way):
            c = self.classes[place : place + 1]
            most = max(self.gain(at, "") if place in self.ends else -math.inf, self.gain(at, c) + most if c else -math.inf)
            self.prospects[place, at] = most
        return most

    def end(self, start: int) -> int | None:
        """The last end of a credential that begins at ``start``, if any."""
        at, total, found = 0, 0.0, None
        for c in symbols(self.run[start : start + LEAST_LENGTH]):
            total += self.gain(at, c)
            if total == -math.inf:
                return None
            at = self.automaton.next[at][c]
        place = start + LEAST_LENGTH
        while total + self.prospect(place, at) >= 0:
            if place in self.ends and total + self.gain(at, "") >= 0:
                found = place
            c = self.classes[place : place + 1]
            if not c or self.gain(at, c) == -math.inf:
                break
            total, place, at = total + self.gain(at, c), place + 1, self.automaton.next[at][c]
        return found


class CredentialScorer:
    """One automaton per format, each with the score its own examples reach."""

    def __init__(self, examples: list[tuple[str, str]]):
        self.models = []
        for name in sorted({n for n, _ in examples}):
            own = [symbols(v) for n, v in examples if n == name]
            learned, tried = own[: len(own) * 3 // 4], own[len(own) * 3 // 4 :]
            automaton = Automaton(learned)
            scores = sorted(automaton.score(s) for s in tried)
            usual = [x for x in scores if x > -math.inf] or [0.0]
            self.models.append((name, automaton, usual[len(usual) // 50] - 0.05))

    def name(self, token: str) -> str | None:
        """The format the token most likely has, if any."""
        read = symbols(token)
        margins = [(automaton.score(read) - least, name) for name, automaton, least in self.models]
        margin, name = max(margins)
        return name if margin >= 0 else None

    def spans(self, run: str) -> list[tuple[int, int]]:
        """(start, end) of the credentials in a run of characters, also where
        separators join them to other text. Of overlapping ones the first is
        taken, as long as it can be, so that no part of it is left out."""
        ends = {i for i in range(1, len(run) + 1) if run[i - 1] not in "+/.=" and run[i : i + 1] in SEPARATORS}
        readers = [Reader(automaton, least, run, ends) for _, automaton, least in self.models]
        found, free = [], 0
        for start in range(len(run) - LEAST_LENGTH + 1):
            if start >= free and run[start] not in SEPARATORS and (start == 0 or run[start - 1] in SEPARATORS):
                free = max((reader.end(start) or 0 for reader in readers), default=0) or free
                if free > start:
                    found.append((start, free))
        return found


@lru_cache(maxsize=1)
def default_scorer() -> CredentialScorer:
    return CredentialScorer(labelled_examples())


def find_credentials(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret, by start and then kind as listed:
    the base kinds and "format" for what the automata add. Base spans stay
    even where they overlap; an added one overlaps none."""
    text = text or ""
    found = []
    for order, (kind, pattern, group, least) in enumerate(BASE):
        matches = (LONG_HEX if kind == "hex" else pattern).finditer(text)
        found += [(m.start(), order, kind, m.end()) for m in matches if m.end(group) - m.start(group) >= least]
    rest, at = [], 0
    for start, _, _, end in sorted(found):
        rest += [text[at:start], " " * (max(end, at) - max(start, at))]
        at = max(end, at)
    for m in CANDIDATE.finditer("".join(rest) + text[at:]):
        found += [(m.start() + start, len(BASE), "format", m.start() + end) for start, end in default_scorer().spans(m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def scan_credentials(docs: DataFrame) -> DataFrame:
    """Secrets of every document: doc_id, n_assign, n_access, n_hex,
    base_sha256 (digest of the base spans) and spans (all, as
    kind:start:end joined by commas, in code points). Null and empty texts
    hold none."""

    @F.pandas_udf("string")
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: ",".join(f"{k}:{s}:{e}" for k, s, e in find_credentials(t)))

    listed = docs.select("doc_id", spans("text").alias("spans"))
    each = F.filter(F.split("spans", ","), lambda s: s != "")
    count = lambda kind: F.size(F.filter(each, lambda s: s.startswith(f"{kind}:"))).cast("bigint").alias(f"n_{kind}")
    base = F.array_join(F.filter(each, lambda s: ~s.startswith("format:")), ",")
    return listed.select("doc_id", *[count(kind) for kind, *_ in BASE], F.sha2(base, 256).alias("base_sha256"), "spans")
