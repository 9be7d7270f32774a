import random

from tallyspark.llm import toxicity
from tallyspark.llm.toxicity import LexiconAutomaton, Term
from tests.llm.helpers import clashing, documents


def within_one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    return len(b) - len(a) < 2 and any(
        a[i:] == b[i + 1:] if len(a) < len(b) else a[i + 1:] == b[i + 1:]
        for i in range(len(b)) if a[:i] == b[:i]) or a == b


def test_automaton_matches_edit_distance():
    # Mild insults and words near them, made up for the test.
    terms = [Term("idiot", False), Term("moron", False), Term("scum", False), Term("trash", False), Term("clown", False), Term("vequ", True),
             Term("vequx", False), Term("scumbag", False)]
    automaton, rng = LexiconAutomaton(terms), random.Random(3)
    classes, tried = automaton.classes(), ["idiot", "idiots", "diot", "iidiot", "idioot", "xdiot", "scum", "scu", "vequx", "vequxyz", "veq", "trsh"]
    for _ in range(5000):
        w = list(rng.choice(terms).text)
        for _ in range(rng.randrange(3)):
            i = rng.randrange(len(w) + 1)
            w[i:i + rng.randrange(2)] = rng.choice(["", "a", "o", "z", "é"])
        tried.append("".join(w))
    for w in tried:
        state = 1
        for c in w:
            state = automaton.table[state, classes[ord(c)]]
        exact = any(w.startswith(t.text) if t.stem else w == t.text for t in terms)
        near = any(not t.stem and len(t.text) >= 5 and within_one_edit(w, t.text) for t in terms)
        assert automaton.verdict[state] == (2 if exact else 1 if near else 0), w


def model():
    rng = random.Random(1)
    names = [a + b for a in "table chair window garden river letter market summer".split() for b in ("", "s", "like", "wise")]
    plain = [" ".join(rng.choice(names) for _ in range(30)) for _ in range(400)]
    toxic = [p + f" {rng.choice(names)} idiot" for p in plain[:100]]
    # Quoted uses count as harmless in these made-up labels.
    quoted = [p + ' he said "what an idiot" once' for p in plain[100:103]]
    return toxicity.Model(toxic + plain[103:] + quoted, [1] * 100 + [0] * 300)


def test_scores_and_odd_rows(spark):
    texts = [None, "", "a river", "such an idiot", "such an idoit idiott", "river " * 50_000 + "idiot", 'they wrote "what an idiot" there']
    got = toxicity.score(clashing(documents(spark, texts)), model()).orderBy("doc_id").collect()
    assert [r.predicted for r in got[:6]] == [0, 0, 0, 1, 1, 1]
    assert got[6].score < got[3].score
    assert all(0 <= r.score <= 1 for r in got)
    assert toxicity.score(documents(spark, ["x"]).limit(0), toxicity.Model([], [])).count() == 0


def test_harmless_words_near_a_term_do_not_hide_misspelled_ones(spark):
    # Made-up labelled texts: "oron" is an ordinary word here, one edit from the insult "moron".
    rng = random.Random(2)
    names = [a + b for a in "table chair window garden river letter market summer".split() for b in ("", "s", "like", "wise")]
    plain = [" ".join(rng.choice(names) for _ in range(30)) for _ in range(600)]
    toxic = [f"{p} {rng.choice(names)} {w}" for w in ("idiot", "moron") for p in plain[:100]]
    fitted = toxicity.Model(toxic + [p + " oron" for p in plain[200:350]] + plain[350:], [1] * 200 + [0] * 400)
    texts = ["such an idiott", "a morn", "what idot", "the oron", "the oron and a morron", 'they wrote "idiott" there', "a river"]
    got = toxicity.score(documents(spark, texts), fitted).orderBy("doc_id").collect()
    assert [r.predicted for r in got[:5]] == [1, 1, 1, 0, 1] and got[6].predicted == 0


def test_misspelled_words_of_a_stem_are_found(spark):
    # Made-up insults that share the stem "grobl".
    rng = random.Random(4)
    names = [a + b for a in "table chair window garden river letter market summer".split() for b in ("", "s", "like", "wise")]
    plain = [" ".join(rng.choice(names) for _ in range(30)) for _ in range(400)]
    toxic = [f"{p} {rng.choice(names)} grobl{rng.choice(['ing', 'er', 'isch', 'ette'])}" for p in plain[:150]]
    fitted = toxicity.Model(toxic + plain[150:], [1] * 150 + [0] * 250)
    texts = ["you groblette", "you goblette", "you grovlisch", "you rrobling", "you groblonk", "you global"]
    got = toxicity.score(documents(spark, texts), fitted).orderBy("doc_id").collect()
    assert [r.predicted for r in got] == [1, 1, 1, 1, 1, 0]


def test_lexicon_keeps_rare_and_short_terms():
    # Made-up insults: 100 of eight letters and one of three.
    rng = random.Random(5)
    names = [a + b for a in "table chair window garden river letter market summer".split() for b in ("", "s", "like", "wise")]
    insults = ["zog", *("".join(rng.choices("bdfgkpvz", k=8)) for _ in range(100))]
    toxic = [f"{name} {w} {rng.choice(names)}" for w in insults for name in names]
    plain = [" ".join(rng.choices(names, k=5)) + " zo zogs" for _ in range(3200)]
    fitted = toxicity.Model(toxic + plain, [1] * len(toxic) + [0] * len(plain))
    assert (fitted.worst([f"such {w}" for w in insults]) == 2).all()
    assert (fitted.worst(["zo", "zogs", "og", "zug"]) == 0).all()


def test_long_words_are_learned_too():
    word = "schrecklicherunsinnvonobenbisunten"  # made up for the test
    texts = [f"some {chr(97 + i % 26)}{i % 7} text {word if i % 4 == 0 else 'fine'}" for i in range(200)]
    texts = [t.replace("text", f"text{chr(97 + i % 26)}{chr(97 + i // 26)}") for i, t in enumerate(texts)]
    assert word in {t.text for t in toxicity.learn_terms(texts, [int(i % 4 == 0) for i in range(200)])}
