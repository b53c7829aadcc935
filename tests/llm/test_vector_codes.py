"""Vector codes against the same rules in plain Python integers. All vectors are made up."""

import hashlib
import math
import random

import numpy as np
import pytest

from postlake.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, numbers string"


@pytest.mark.parametrize("size", [1 << 3, 1 << 20, 1 << 29])
def test_products_are_exact(size):
    rng = np.random.default_rng(1)
    a, b = rng.integers(-size, size, (3, 5, 8)), rng.integers(-size, size, (3, 8, 4))
    exact = a.astype(object) @ b.astype(object)
    assert (vector_codes.exact_products(a, b).astype(object) == exact).all()


def _expected(rows):
    kept = sorted((k, [math.floor(256 * x) for x in v], label) for k, v, label, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    parts = [[v[4 * p : 4 * p + 4] for _, v, _ in kept] for p in range(16)]
    books = [[list(v) for v in part[:64]] for part in parts]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    near = lambda v, book: min(range(len(book)), key=lambda i: (far(v, book[i]), i))
    for _ in range(2):
        for p, part in enumerate(parts):
            groups = {}
            for v in part:
                groups.setdefault(near(v, books[p]), []).append(v)
            for i, members in groups.items():
                books[p][i] = [sum(c) // len(members) for c in zip(*members, strict=True)]
    found = []
    for i, (key, _, label) in enumerate(kept):
        index = [near(parts[p][i], books[p]) for p in range(16)]
        found.append((key, "".join(f"{j:02x}" for j in index), sum(far(parts[p][i], books[p][j]) for p, j in enumerate(index)), label))
    per_label = {label: sum(r[2] for r in found if r[3] == label) for label in {r[3] for r in found}}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted((k, code, error, per_label[label], digest) for k, code, error, label in found)


@pytest.mark.parametrize("n", [0, 5, 200])
def test_codes_equal_plain_integer_arithmetic(spark, data_dir, n):
    rng = random.Random(n)
    # Few distinct values, so that ties and repeated vectors occur.
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.3, 1000.0]) for _ in range(64)], rng.choice([None, 1, 2]), "x", "y") for i in range(n)]
    bad = [None, [None] * 64, [float("nan")] * 64, [0.0] * 63 + [float("inf")]]
    rows += [(-1 - i, v, 1, None, None) for i, v in enumerate(bad)] + rows[:3]
    found = vector_codes.embedding_codes(spark, data_dir(embeddings=(rows, SCHEMA)))
    single = [(k, [float(np.float32(x)) if x is not None else None for x in v] if v else v, *rest) for k, v, *rest in rows]
    assert sorted(map(tuple, found.collect())) == _expected(single)
