"""Misspelt names against comparing every pair.  All names are made up for the tests."""

import random

from storelens.operators import spelling


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_no_similar_name_is_missed(spark):
    rng = random.Random(4)
    names = sorted({"".join(rng.choices("abc", k=rng.randint(1, 14))) for _ in range(60)})
    texts = set(names)
    for name in names * 6:
        letters = list(name)
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(letters))
            letters[at:at + rng.randint(0, 1)] = rng.choices("abcd", k=rng.randint(0, 1))
        texts.add("".join(letters))
    texts = sorted(texts - {""})
    got = spelling.similar_names(spark.createDataFrame([(t,) for t in texts], "text string"),
                                 spark.createDataFrame([(n,) for n in names], "name string")).collect()
    want = {(t, n, edits(t, n)) for t in texts for n in names if edits(t, n) <= min(2, len(n) // 4)}
    assert len(got) == len(want) > 200 and {tuple(r) for r in got} == want


def test_closest_supplier(spark):
    suppliers = spark.createDataFrame([(3, " Zentrova India "), (2, "ZENTRA"), (5, "Blue Heron"), (4, "Kavilo"), (1, None)],
                                      "supplier_id long, supplier_name string")
    brands = [("zentrva",), ("Zentra",), ("Blue Herron ",), ("Kavilo",), ("Kavilo",), ("Other",), ("",), (None,)]
    got = spelling.fuzzy_supplier_match(spark.createDataFrame(brands, "brand string"), suppliers).collect()
    assert {r.brand: (r.supplier_id, r.edits) for r in got} == {
        "zentrva": (2, 1), "Zentra": (2, 0), "Blue Herron ": (5, 1), "Kavilo": (4, 0), "Other": (None, None), "": (None, None), None: (None, None)}
    assert len(got) == 7
