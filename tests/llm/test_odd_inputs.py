"""Cases that the corpus operators must not trip over; all texts here are made up."""

import time

from tallyhouse.llm import decontaminate, html_text, language, line_chunks, simhash, substrings


def text_of(page):
    return "\n".join(b.text for b in html_text.blocks(page))


def test_markup_hides_only_itself():
    assert text_of("<p>one</p><svg-icon name='x'></svg-icon><p>two</p><select-box>three</select-box>") == "one\ntwo\nthree"
    assert text_of("<p data-x=it's>four</p><p title=\"a > b\">five</p><p title = 'c > d'>six</p>") == "four\nfive\nsix"
    assert text_of("<svg><text>no</text></svg><p>seven</p><title-bar>eight</title-bar><title>no</title>") == "seven\neight"


def test_broken_markup_takes_linear_time():
    for piece in ("<p a='x\">text ", "<a ", "</ ", "<p x=\"", "<svg ", "<!"):
        page = piece * (1_000_000 // len(piece))
        begin = time.monotonic()
        html_text.blocks(page)
        assert time.monotonic() - begin < 20, piece


def test_cuts_keep_characters_whole(spark):
    passages = ["東京都は日本の首都であり世界最大の都市圏の一つである" * 5, "Съешь же ещё этих мягких французских булок, да выпей чаю. " * 4, "🙂🙃😀😁😂🤣😃😄" * 12]
    rows = [(i, f"{i * 7919}〜{passages[i % 3]}ー{i * 104729}é{passages[(i + 1) % 3]}") for i in range(60)]
    found = substrings.drop_repeated_substrings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = dict(rows)
    assert sum(r.n_removed > 0 for r in found) > 50
    for r in found:
        assert len(r.text.encode()) + r.n_removed == r.n_bytes == len(texts[r.doc_id].encode())
        assert set(r.text) <= set(texts[r.doc_id])


def test_extra_columns_of_any_name_pass_through(spark):
    shared = "\n".join(f"line {i} of a passage that two texts share in full" for i in range(8))
    rows = [(1, shared, "a", 1), (2, f"own start\n{shared}\nown end", "b", 2), (3, "a text on its own that nobody else has written before", "c", 3), (None, None, "d", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _doc string, `a.b` int")
    benchmark = spark.createDataFrame([(1, "a text on its own that nobody else has written")], "item_id long, text string")
    for found, kept in (
        (line_chunks.drop_repeated_chunks(docs), "abcd"), (simhash.drop_near_duplicates(docs), None), (decontaminate.drop_leaks(docs, benchmark), "abd"),
    ):
        assert found.columns == docs.columns
        names = "".join(sorted(r["_doc"] for r in found.collect()))
        assert kept is None or names == kept


def test_one_shared_line_stays(spark):
    rows = [(i, f"own words {i}\n\nthe one line that all of these share\n\nmore words {i}") for i in range(100)]
    found = line_chunks.drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.text) for r in found.collect()} == set(rows)


def test_number_signs_are_no_letters(spark):
    rows = [(i, f"{'the cat sat on the mat' if i % 2 else 'le chat est sur le tapis'} {i}", "en" if i % 2 else "fr") for i in range(40)]
    docs = spark.createDataFrame([*rows, (100, "½ ² 12", None), (101, None, None), (102, "", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.label_languages(docs).collect()}
    assert len(found) == 43 and {found[i] for i in (100, 101, 102)} == {("und", 0.0)}
    empty = language.label_languages(docs.where("false"))
    assert empty.count() == 0 and empty.columns[:4] == ["doc_id", "held_out", "lang_pred", "score"]
