from llm.samples import ODD_TEXTS, table

from flowlens.llm.line_windows import remove_repeated_windows


def _expected(texts, window=3):
    first, out = {}, []
    for text in texts:
        lines, gone = (text or "").split("\n"), set()
        for i in range(len(lines) - window + 1):
            own = tuple(lines[i:i + window])
            if any(x.strip(" ") for x in own):
                if own in first:
                    gone.update(range(i, i + window))
                first.setdefault(own, i)
        out.append(None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone))
    return out


def test_later_occurrences_go_and_nothing_else(spark):
    passage = "first line\nsecond line\nthird line"
    texts = [passage + "\nown end", "own start\n" + passage + "\nfourth", "before\n" + passage + "\nfourth\nafter",
             passage, "second line\nthird line", "p\nq\nr\ns\nt\nu", "q\nr\ns\nx\nr\ns\nt", "\n\n\n\n", *ODD_TEXTS]
    found = {r.doc_id: r for r in remove_repeated_windows(table(spark, texts)).collect()}
    assert [found[i].text for i in range(len(texts))] == _expected(texts)
    assert found[3].text == "" and (found[3].n_lines, found[3].n_removed) == (3, 3)
    assert found[0].node == "kept" and found[0].n_removed == 0


def test_rows_repeated_whole_count_as_one_document(spark):
    rows = table(spark, ["a\nb\nc\nd"])
    found = remove_repeated_windows(rows.union(rows)).collect()
    assert [r.text for r in found] == ["a\nb\nc\nd"] * 2
    assert remove_repeated_windows(rows.limit(0)).count() == 0
