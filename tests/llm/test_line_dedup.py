import random
from collections import defaultdict

from rentwatch.llm.line_dedup import drop_shared_lines

BLANKS = " \t\n\x0b\x0c\r"


def key(line):
    return line.strip(BLANKS).translate({c: c + 32 for c in range(65, 91)})


def expected(rows, least_chars=40, least_docs=5):
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n") if i is not None else []:
            holders[key(line)].add(i)
    shared = {k: max(v) for k, v in holders.items() if len(k) >= least_chars and len(v) >= least_docs}
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        left = [l for l in lines if i is None or shared.get(key(l), i) == i]
        out.append((i, "\n".join(left), len(lines), len(lines) - len(left)))
    return sorted(out, key=str)


def found(docs):
    return sorted(map(tuple, drop_shared_lines(docs).collect()), key=str)


def test_same_lines_left_as_by_hand(spark):
    draw = random.Random(3)
    common = [f"This notice number {i} stands below very many pages É{i}" for i in range(8)] + ["short but common", "", "x" * 39, "é" * 40]
    rows = []
    for i in range(60):
        lines = [draw.choice(common) if draw.random() < 0.5 else f"line {draw.random()} of this very document alone" for _ in range(draw.randrange(1, 9))]
        lines = [draw.choice((l, l.upper() if l.isascii() else l, f" \t{l}\r")) for l in lines]
        rows.append((i, "\n".join(lines)))
    # Repeated rows, two texts under one id, and texts that consist of shared lines only.
    rows += [rows[7], (7, common[0]), (100, common[1]), (-5, "\n".join([common[1]] * 3)), (None, common[0]), (None, common[0])]
    rows += [(101, None), (102, ""), (103, "\n" * 5), (104, "\n".join(f"{common[i % 8]} {i // 900}" for i in range(9000)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as line", "2 as positions", "3 as code", "4 as lines")
    assert found(docs) == expected(rows)


def test_lines_of_few_documents_stay(spark):
    line = "A line that one document repeats and that three others hold."
    rows = [(1, "\n".join([line] * 9)), (2, line), (3, line), (4, line)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(docs) == expected(rows)
    assert found(docs.limit(0)) == []


def test_odd_rows(odd_docs):
    rows = [tuple(r) for r in odd_docs.select("doc_id", "text").collect()]
    assert found(odd_docs) == expected(rows)
