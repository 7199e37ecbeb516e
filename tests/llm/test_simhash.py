"""SimHash fingerprints and their groups against brute force."""

import random

import xxhash
from corpora import documents, words

from wallclock.llm import simhash


def plain_fingerprint(text):
    own = [w.lower() if w.isascii() else w for w in words(text)]
    grams = [" ".join(own[i : i + 4]) for i in range(max(1, len(own) - 3))] if own else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    parent = list(range(len(prints)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4:
                x, y = root(i), root(j)
                parent[max(x, y)] = min(x, y)
    return [root(i) for i in range(len(prints))]


def test_groups_of_edited_texts(spark):
    rng = random.Random(2)
    bases = [[f"w{rng.randrange(900)}" for _ in range(n)] for n in (3, 5, 300, 900)]
    texts = [None, "", " \n", "Ab", "aB", "x\x1cy É"]
    for _ in range(90):
        text = list(rng.choice(bases))
        for _ in range(rng.choice([0, 1, 2, 9])):
            text[rng.randrange(len(text))] = "new"
        texts.append(" ".join(text))
    docs = documents(spark, texts).selectExpr("*", "1 as fingerprint", "2 as component", "3 as entry")
    found = sorted(simhash.similar_groups(docs).collect())
    want = [plain_fingerprint(t) for t in texts]
    assert [r.fingerprint % 2**64 for r in found] == want
    assert [r.component_id for r in found] == plain_groups(want)
    assert len(set(plain_groups(want))) < len(set(want))
    assert simhash.similar_groups(docs.filter("false")).count() == 0


def test_every_link_within_the_radius_is_found(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for one in list(prints):  # chains, and crowds around one fingerprint
        for _ in range(60):
            one ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 4, 5])))
            prints.add(one)
    centre = next(iter(prints))
    prints |= {centre ^ 1 << a ^ 1 << b for a in range(64) for b in range(a)}
    prints = sorted(prints)
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in prints]
    links = simhash.similar_fingerprints(spark.createDataFrame(signed, "fingerprint long")).collect()
    place = {p: i for i, (p,) in enumerate(signed)}
    parent = list(range(len(prints)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        assert (prints[place[a]] ^ prints[place[b]]).bit_count() <= 4
        x, y = root(place[a]), root(place[b])
        parent[max(x, y)] = min(x, y)
    assert [root(i) for i in range(len(prints))] == plain_groups_fast(prints)


def plain_groups_fast(prints):
    group = [None] * len(prints)
    for i in range(len(prints)):
        if group[i] is None:
            group[i], waiting = i, [prints[i]]
            while waiting:
                one = waiting.pop()
                for j, other in enumerate(prints):
                    if group[j] is None and (one ^ other).bit_count() <= 4:
                        group[j] = i
                        waiting.append(other)
    return group


def test_long_texts_are_read_in_parts(monkeypatch):
    text = " ".join(f"w{i % 1013}" for i in range(5000)) + "\n"
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "CHUNK", 7)
    assert simhash.fingerprint(text) == whole == (plain_fingerprint(text) + 2**63) % 2**64 - 2**63
    assert simhash.fingerprint("one  two\tthree") == (plain_fingerprint("one two three") + 2**63) % 2**64 - 2**63
