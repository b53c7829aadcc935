"""Topics of made-up posts about three subjects that share only everyday words."""

import random
from collections import Counter

from postlake.plans import topics

SUBJECTS = {
    "sea": "harbour sail anchor tide captain storm deck rope gull wave".split(),
    "kitchen": "onion butter oven recipe flour pepper soup knife dough salt".split(),
    "match": "goal striker referee penalty stadium league keeper corner fans whistle".split(),
}


def test_planted_subjects_are_found(spark):
    made = random.Random(4)
    rows, subject_of = [], {}
    for i in range(360):
        name = list(SUBJECTS)[i % 3]
        words = made.choices(SUBJECTS[name], k=7) + made.choices(["today", "really", "some"], k=3)
        made.shuffle(words)
        rows.append((str(i), f"RT @sea_captain: {' '.join(words)} https://goal.example/{i}"))
        subject_of[str(i)] = name
    rows += [("none", None), ("blank", " "), ("link", "https://onion.example @goal")]
    found = topics.assign_topics(spark.createDataFrame(rows, "id string, text string"), n_topics=3).collect()
    by_id = {r["id"]: r for r in found}
    assert len(found) == len(by_id) == len(rows)
    assert all(by_id[i]["topic"] is None and by_id[i]["share"] is None for i in ("none", "blank", "link"))
    topic_of = {}
    for name in SUBJECTS:
        topic, n = Counter(by_id[i]["topic"] for i, s in subject_of.items() if s == name).most_common(1)[0]
        assert n >= 0.95 * 120
        leading = next(r["leading_words"] for r in found if r["topic"] == topic)
        assert len(set(leading) & set(SUBJECTS[name])) >= 6, leading
        topic_of[name] = topic
    assert len(set(topic_of.values())) == 3


def test_no_words_give_no_topics(spark):
    assert topics.assign_topics(spark.createDataFrame([], "id string, text string")).collect() == []
    one = topics.assign_topics(spark.createDataFrame([("1", None)], "id string, text string")).collect()
    assert [tuple(r) for r in one] == [("1", None, None, None)]
