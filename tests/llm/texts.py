"""Small invented documents with odd rows, and plain Python statements of what the operations return."""

from __future__ import annotations

import hashlib
import random
import re

import xxhash

SPACE = re.compile(r"[\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Extra columns bear names that the operations use for columns of their own.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, word string, kept string, text_key string, fingerprint string, train string"
EXTRA = (0.5, "w", "k", "t", "f", "r")


def space_words(text: str | None) -> list[str]:
    return [w for w in SPACE.split(text or "") if w]


def letter_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def invented_texts(n: int = 120, seed: int = 5) -> list[str | None]:
    """Made-up texts: copies, near copies, shared passages, NULL, empty, blank and very long ones."""
    draw = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in ("Ta", "ré", "mi", "lo", "Übe", "ka") for b in ("n", "sto", "rl", "ß", "q.", "nd,", "x")]
    prose = lambda size: "".join(draw.choice(vocabulary) + draw.choice((" ", " ", " ", "  ", "\n", "\t")) for _ in range(size))
    shared = [prose(30) for _ in range(4)]
    texts: list[str | None] = [None, "", " \n\t ", "a", None, "", "\x1c odd \x85 marks   here \x00 end", "word " * 50, prose(9000)]
    while len(texts) < n:
        kind = draw.random()
        if kind < 0.2:
            texts.append(draw.choice(texts[6:]))
        elif kind < 0.3:
            texts.append(SPACE.sub(" \n", draw.choice(texts[6:])))
        elif kind < 0.4:
            texts.append(draw.choice(texts[6:]) + " more")
        elif kind < 0.6:
            texts.append(prose(draw.randrange(25)) + draw.choice(shared) + prose(draw.randrange(25)) + draw.choice(shared))
        else:
            texts.append(prose(draw.randrange(1, 200)))
    return texts


def rows_of(texts: list[str | None]) -> list[tuple]:
    """Rows with ids in no order."""
    ids = list(range(0, 3 * len(texts), 3))
    random.Random(1).shuffle(ids)
    return [(i, t, "en", "web", len(t or ""), *EXTRA) for i, t in zip(ids, texts)]


def table(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def copies(rows: list[tuple]) -> set[tuple]:
    groups: dict[str, list[int]] = {}
    plain = lambda text: SPACE.sub(" ", text or "")
    for doc_id, text, *_ in rows:
        groups.setdefault(plain(text), []).append(doc_id)
    return {(i, min(g := groups[plain(t)]), len(g), i == min(g), sha256(plain(t))) for i, t, *_ in rows}


def leaks(rows: list[tuple], items: list[tuple], size: int = 10) -> set[tuple]:
    out = set()
    for doc_id, text, *_ in rows:
        words, hit, found = letter_words(text), set(), set()
        for item_id, item in items:
            item_words = letter_words(item)
            n = min(size, len(item_words))
            windows = {tuple(item_words[i:i + n]) for i in range(len(item_words) - n + 1)} if n else set()
            for at in range(len(words) - n + 1) if n else ():
                if tuple(words[at:at + n]) in windows:
                    hit.update(range(at, at + n))
                    found.add(str(item_id))
        out.add((doc_id, len(words), len(hit), len(found), sha256(",".join(sorted(found))), bool(hit)))
    return out


def without_repeats(rows: list[tuple], size: int = 20) -> set[tuple]:
    seen, out = set(), set()
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        words, gone = space_words(text), set()
        for at in range(len(words) - size + 1):
            window = tuple(words[at:at + size])
            if window in seen:
                gone.update(range(at, at + size))
            seen.add(window)
        out.add((doc_id, len(words), len(gone), sha256(" ".join(w for i, w in enumerate(words) if i not in gone))))
    return out


def fingerprint(text: str | None, shingle: int = 3) -> int:
    words = space_words((text or "").translate(LOWER))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def linked(points: dict[int, int], radius: int = 2) -> dict[int, int]:
    """Least id reachable from each id by steps of at most ``radius`` bits."""
    root = {i: i for i in points}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(points)
    for i in ids:
        for j in ids:
            if i < j and (points[i] ^ points[j]).bit_count() <= radius:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}
