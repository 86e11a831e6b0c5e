import random
import re
from collections import Counter
from itertools import permutations

from rentwatch.llm.filter_audit import audit_filters, packed_outcomes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failed(i, text, earlier):
    words = WORD.findall(text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": any(t == text and i is not None and j is not None and j < i for j, t in earlier),
    }


def expected(rows, labels):
    """Every order applied filter by filter to every document."""
    texts = [(i, t or "") for i, t, _ in rows]
    judged = [(lang or "", failed(i, t or "", texts), labels.get(i, (0, 0))) for i, t, lang in rows]
    counts, shapley = Counter(), Counter()
    for part in {lang for lang, _, _ in judged}:
        for order in permutations("ABCDE"):
            left = [(f, y) for lang, f, y in judged if lang == part]
            gone = []
            for step, name in enumerate(order, 1):
                removed = [(f, y) for f, y in left if f[name]]
                key = part, "".join(order), step
                counts[key] = (
                    len(left) - len(removed),
                    len(removed),
                    sum(f[name] for f, _ in gone),
                    sum(f[name] and sum(f.values()) == 1 for f, _ in left + gone),
                    sum(y[0] == 1 for _, y in removed),
                    sum(y[1] == 1 for _, y in removed),
                )
                shapley[part, name] += len(removed)
                left = [x for x in left if x not in removed]
                gone += removed
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in counts.items()}


def found(docs, labels):
    return {tuple(r[:3]): tuple(r[3:]) for r in audit_filters(docs, labels).collect()}


def test_same_counts_as_applying_every_order(spark):
    draw = random.Random(5)
    rows = []
    for i in range(150):
        words = [f"w{draw.randrange(draw.choice((40, 4000)))}" for _ in range(draw.choice((5, 199, 200, 300)))]
        text = " ".join(words) + draw.choice(("", "", " $", " " + "X" * draw.randrange(60)))
        rows.append((i, draw.choice((text, text, rows[-1][1] if rows else text)), draw.choice(("en", "de", None, ""))))
    rows += [(200, None, "fr"), (201, "", "fr"), (None, "", "fr")]
    labels = {i: (draw.randrange(2), draw.randrange(2)) for i in range(0, 180, 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 as first", "2 as part", "3 as good")
    table = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    assert found(docs, table) == expected(rows, labels)
    assert found(docs.limit(0), table) == {}


def test_fields_hold_counts_beyond_32_bits():
    wide = sum(packed * (1 << 55) for packed in packed_outcomes("AB"))
    fields = [wide >> 64 * i & (1 << 64) - 1 for i in range(16)]
    # Of the four sets of failed filters one is kept by both steps and two by the first one.
    assert fields[:4] == [2 << 55, 1 << 55, 2 << 55, 1 << 55]
    assert wide >> 64 * 16 == 0
