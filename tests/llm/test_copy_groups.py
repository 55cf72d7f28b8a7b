"""Groups of copies that are linked only through others."""

from cargolens.llm.jaccard_join import near_duplicates


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_chains_and_scattered_edits_equal_brute_force(spark):
    base = [f"w{i}" for i in range(400)]
    # Windows that move on by four words are linked to their neighbours only.
    texts = {i: " ".join(base[4 * i : 4 * i + 80]) for i in range(60)}
    # One text with other words at two places each: some pairs are near, some are not.
    for i in range(80):
        words = [f"v{j}" for j in range(90)]
        words[(i * 7) % 90], words[(i * 13 + 5) % 90] = f"x{i}", f"y{i}"
        texts[100 + i] = " ".join(words)
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == group
