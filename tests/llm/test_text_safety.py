import random
import re

from kilowatt.llm import pii, toxicity


def test_identifiers_equal_the_plain_patterns():
    """Random strings of the patterns' characters; all numbers and addresses are made up."""
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def right(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(part) <= 255 for part in found.split("."))
        if kind == "card":
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            return 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    random.seed(6)
    seen = set()
    for _ in range(20_000):
        text = "".join(random.choices("0123456789012 .-+()@a_é", k=random.randint(0, 60)))
        expected = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, text) if right(k, m[0])]
        assert pii.identifiers(text) == expected, text
        seen.update(k for k, _, _ in expected)
    assert seen == set(plain)


def test_terms_that_reveal_an_entity_are_replaced(spark):
    """A made-up name that stands only beside one made-up address, among common words."""
    rows = [(i, f"the report by Zorblatt jo{i % 2}@mail.example with the figures", 1) for i in range(8)]
    rows += [(100 + i, "the report with the figures of the year", 1) for i in range(200)]
    rows += [(400, "a note on Zorblatt", 1), (401, None, 1), (401, "", 1), (None, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    out = pii.find_personal_data(docs, most_disclosed=0.7).collect()
    assert len(out) == len(rows)
    clean = {r.doc_id: r.clean_text for r in out}
    assert clean[0] == "the report by [TERM] [EMAIL] with the figures" or "Zorblatt" not in clean[0]
    assert "Zorblatt" not in clean[400]
    assert clean[100] == "the report with the figures of the year"
    assert pii.find_personal_data(docs.limit(0)).count() == 0


def test_a_name_far_from_a_rare_entity_is_replaced(spark):
    """A made-up name in the one document that has a made-up address, many words before it."""
    common = "the report with the figures of the year and all that was said about them before the end"
    rows = [(i, common) for i in range(300)] + [(300, f"Zorblatt {common} jo@mail.example")]
    out = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id >= 299").collect()
    assert {r.doc_id: r.clean_text for r in out} == {299: common, 300: f"[TERM] {common} [EMAIL]"}


def test_ordinary_rare_words_stay(spark):
    """Made-up texts: rare lower-case words beside one made-up address stay, a short capitalised name beside it goes."""
    common = "the report with the figures of the year"
    rows = [(i, common) for i in range(300)]
    rows += [(300, f"Qi {common} zymurgy quokka jo@mail.example"), (301, f"{common} Quokka"), (302, f"{common} Vex"), (303, f"Vex {common} al@mail.example")]
    out = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id >= 300").collect()
    clean = {r.doc_id: r.clean_text for r in out}
    assert clean[300] == f"[TERM] {common} zymurgy quokka [EMAIL]"
    assert (clean[301], clean[302], clean[303]) == (f"{common} Quokka", f"{common} Vex", f"Vex {common} [EMAIL]")


def test_a_log_of_many_addresses_gives_no_pairs(spark):
    """A made-up log of 20,000 addresses and as many words: 400 million pairs if each were formed."""
    log = " ".join(f"10.{i // 65536}.{i // 256 % 256}.{i % 256} " + "".join(chr(97 + int(d)) for d in str(i)) for i in range(20_000))
    near = pii._near_terms(spark.createDataFrame([(log,), (log,), ("a 10.0.0.1",)], "text string"))
    assert near.count() < 80_000
    assert {(r.with_entity, r.both) for r in near.where("term = 'a'").collect()} == {(2, 2), (3, 3), (None, 3)}


def test_the_term_filter_knows_all_its_terms(spark):
    terms = [f"é{i}" for i in range(5000)]
    wanted = pii.term_filter(spark.createDataFrame([(t,) for t in terms], "term string"))
    assert all(map(wanted, terms)) and sum(wanted(f"other{i}") for i in range(5000)) < 50


def test_insults_are_learned_and_weighed_by_clause(spark):
    """Made-up words stand for insults; their endings vary, and a fifth of the texts is held out."""
    random.seed(7)
    word = lambda: "".join(random.choices("aeilmnorst", k=random.randint(3, 8)))
    rows = []
    for i in range(1500):
        words = [word() for _ in range(random.randint(5, 60))]
        if toxic := i % 8 == 0:
            for _ in range(2):
                words.insert(random.randrange(len(words)), random.choice(["blorg", "quazz"]) + word())
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.toxicity_scores(table.where("doc_id % 5 = 0"), table.where("doc_id % 5 != 0")).collect()
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in scored) >= 0.97 * len(scored)

    found = lambda text: [match for match, _ in toxicity.find_matches(text, {"blorg": 1.0})]
    assert found("You blorg!") == ["aimed insult"]
    assert found("not a blorg, he said") == ["negated insult"]
    assert found("she called him a blorgon") == ["reported insult"]
    assert found("I will kill you") == ["threat"]
    assert found("kill time") == found("") == found(None) == []


def test_odd_rows_and_labels(spark):
    docs = spark.createDataFrame([(1, None, 1.0), (None, "", 1.0), (1, "kill you", 1.0)], "doc_id long, text string, score double")
    none = spark.createDataFrame([(None, 1), ("a", None)], "text string, toxic int")
    out = toxicity.toxicity_scores(docs, none).collect()
    assert sorted(r.score > 0 for r in out) == [False, False, True]
    assert toxicity.toxicity_scores(docs.limit(0), none).count() == 0
