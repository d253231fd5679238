import random
import re
from collections import Counter

from starhouse.llm.fm_index import LEFT, RIGHT, NearWords
from starhouse.llm.spelling_variants import group_spelling_variants


def deletions(word: str) -> set:
    return {word[:i] + word[i + 1:] for i in range(len(word))}


def near_words(words) -> dict:
    """Near words by comparing patterns with one letter left out or replaced by a blank."""
    near = {word: set() for word in words}
    holders: dict = {}
    for word in words:
        for i in range(len(word)):
            holders.setdefault(word[:i] + " " + word[i + 1:], []).append(word)
        for shorter in deletions(word) & near.keys():
            near[word].add(shorter)
            near[shorter].add(word)
    for group in holders.values():
        for word in group:
            near[word].update(group)
    return {word: found - {word} for word, found in near.items()}


def expected(texts, least_letters=6, least_count=5, times=5) -> set:
    lower = {upper: upper + 32 for upper in range(65, 91)}
    counts = Counter(w for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(lower)) if len(w) >= least_letters)
    counts = {word: n for word, n in counts.items() if n >= least_count}
    near = near_words(counts)
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= times * n:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_search_finds_all_words_at_one_edit():
    draw = random.Random(1)
    for alphabet, size, longest in (("ab", 200, 9), ("abcdeé÷", 1500, 9), ("a", 30, 40), ("ab", 40, 300)):
        words = sorted({"".join(draw.choice(alphabet) for _ in range(draw.randrange(2, longest))) for _ in range(size)})
        queries = words[::2] + ["xyz", "ab", "a" + words[0] + "z"]
        search = NearWords([word.encode("latin-1") for word in words], [query.encode("latin-1") for query in queries])
        found = [(queries[q], words[w]) for side in (LEFT, RIGHT) for q, w in zip(*(part.tolist() for part in search.pairs(side)))]
        near = near_words({*words, *queries})
        assert sorted(found) == sorted((query, word) for query in queries for word in near[query] if word in words)


def test_odd_texts_chains_and_crowded_letters(spark, tmp_path):
    draw = random.Random(2)
    chain = ["colour " * 2000, "coloür " * 300, "coloürs " * 50, "coloürse " * 6, "colourz colours " * 5, "Colored colored COLORED colorEd"]
    crowd = [" ".join("prefix" + "".join(draw.choice("abc") for _ in range(4)) for _ in range(3000)) for _ in range(2)]
    texts = [None, "", " \n", *chain, *crowd, "aaaaaa-aaaaaaa " * 5, "x" * 5000 + " " + "÷×ßàéÿ ÉÉÉÉÉÉ " * 5, ("y" * 400 + " " + "y" * 401 + ",") * 5]
    frame = spark.createDataFrame([(text, 1) for text in texts], "text string, n int").repartition(3)
    for shard in (20, 25_000):
        got = group_spelling_variants(frame, str(tmp_path / str(shard)), words_per_shard=shard).collect()
        assert len(got) == len({r.word for r in got}) and {tuple(r) for r in got} == expected(texts)
    assert group_spelling_variants(frame.limit(0), str(tmp_path / "empty")).count() == 0


def test_whole_table_matches_brute_force(spark, small_dir, odd_dir, tmp_path):
    for data_dir in (small_dir, odd_dir):
        documents = spark.read.parquet(f"{data_dir}/documents.parquet")
        want = expected([r.text for r in documents.select("text").collect()])
        assert {tuple(r) for r in group_spelling_variants(documents, str(tmp_path / data_dir.replace("/", "-"))).collect()} == want
