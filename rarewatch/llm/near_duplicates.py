"""Near-duplicate documents by bottom-k sketches of one hash function.

A document is the set of its distinct five-word shingles, each hashed to one long. Two documents
are linked when their sets have a Jaccard similarity of at least the threshold. The work goes in
steps that keep hot passages and large groups of copies cheap, without dropping any link:

1. Documents with equal sets form one class; only its smallest doc_id goes on.
2. The k smallest hashes of a class are its sketch. Linked classes share many sketch values, so a
   class with too few values that any other class holds can have no link and leaves. The first values
   of the sketches tell that of most classes, so only the others have their whole sketches compared.
3. The remaining values are ordered from rare to common, and only the first few of each class enter
   the inverted lists: as many as make sure that two linked classes meet in one list. A passage
   that thousands of documents quote is common, so it doesn't bring those documents together.
4. For what is left, full sets tell how many shingles a class shares with any other. That bounds its
   similarity to a partner by the partner's size, and ends most classes that only share a passage.
5. Each list has a hub, the class that shares most with others, and each class is compared with the hub
   that it meets most. That joins a group of near copies in as many comparisons as it has members.
   Then only members of different components are left to compare; hubs go on until those pairs are few.
   What a class has in common with a large component as a whole then ends most of its pairs with the
   members. So does what it differs from its hub in, unless the other class differs in the same way. The
   pairs left are all compared.
6. A pair is first judged by the sketch of its union, then by its full sets.

Step 2 and 3 use the number of common sketch values that a linked pair reaches but for a chance of
about one in 100,000 (exactly, if both sets fit their sketches).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarewatch.llm.common import ascii_lower, stored, words
from rarewatch.llm.graph import components
from rarewatch.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PCT = 75
SKETCH_SIZE, FIRST_VALUES = 64, 24
# Compare all remaining pairs of the lists once they are at most this many per entry of the first lists. At first a class
# counts as one entry, however many lists it is in. A round of hubs allows more by this factor, since what the first hubs
# don't join is rarely joined by later ones.
PAIRS_PER_ENTRY, MORE_PAIRS = 4, 32
# Members that make a component large enough to be compared with as a whole.
CROWD = 8
# Columns of 64 bits that mark what a class differs from its hub in.
MARKS = [f"marks_{i}" for i in range(4)]


def with_shingles(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``shingles``: the sorted distinct hashes of the text's five-word shingles.

    Fewer than five words give one shingle of all of them; no words give an empty array.
    """
    d = docs.withColumn("_words", words(ascii_lower(F.col(text))))
    d = d.withColumns({"_n": F.size("_words"), "_starts": F.slice("_words", 1, F.greatest(F.size("_words") - (SHINGLE_WORDS - 1), F.least(F.size("_words"), F.lit(1))))})
    at = lambda i, k: F.get("_words", i + k)
    hashes = F.transform("_starts", lambda w, i: F.xxhash64(w, *[at(i, k) for k in range(1, SHINGLE_WORDS)], F.least(F.col("_n"), F.lit(SHINGLE_WORDS))))
    return d.withColumn("shingles", F.sort_array(F.array_distinct(hashes))).drop("_words", "_n", "_starts")


def least_common(size: Column, sketch_size: int = SKETCH_SIZE) -> Column:
    """Common values that the sketches of a linked pair have at least, by the smaller size of sketch."""
    share = SIMILAR_PCT / 100
    expected = size * share
    slack = 4.3 * F.sqrt(size * share * (1 - share))
    return F.greatest(F.lit(1), F.floor(F.when(size < sketch_size, expected - slack / 2).otherwise(expected - slack))).cast("int")


def similar(both: Column, a: Column, b: Column) -> Column:
    return 100 * both >= SIMILAR_PCT * (a + b - both)


def _likely(a: Column, b: Column) -> Column:
    """Whether the union's sketch leaves the pair a chance to reach the threshold."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH_SIZE)
    both = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return both >= least_common(F.size(union))


def _confirmed(pairs: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets reach the threshold."""
    side = lambda t, k, *cols: t.select(F.col("node").alias(k), *[F.col(c).alias(f"{c}_{k}") for c in cols])
    near = pairs.join(side(classes, "a", "n_shingles", "sketch"), "a").join(side(classes, "b", "n_shingles", "sketch"), "b")
    near = near.where(100 * F.least("n_shingles_a", "n_shingles_b") >= SIMILAR_PCT * F.greatest("n_shingles_a", "n_shingles_b"))
    near = stored(near.where(_likely(F.col("sketch_a"), F.col("sketch_b"))).select("a", "b"), "near-pairs")
    full = near.join(side(sets, "a", "shingles"), "a").join(side(sets, "b", "shingles"), "b")
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return full.where(similar(both, F.size("shingles_a"), F.size("shingles_b"))).select("a", "b")


def _linkable(classes: DataFrame) -> DataFrame:
    """The classes that can have a link by the first values of their sketches, which are smaller sketches of their own."""
    first = F.slice("sketch", 1, FIRST_VALUES)
    entries = classes.select("node", F.size(first).alias("held"), F.explode(first).alias("value"))
    shared = entries.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1").select("value")
    known = entries.join(shared, "value", "left_semi").groupBy("node", "held").agg(F.count("*").alias("n_shared"))
    wanted = stored(known.where(F.col("n_shared") >= least_common(F.col("held"), FIRST_VALUES)).select("node"), "linkable")
    return stored(classes.join(wanted, "node", "left_semi"), "linkable-classes")


def _inverted_lists(classes: DataFrame) -> DataFrame:
    """(value, node, weight): the rare part of every sketch that can have a link."""
    held = F.size("sketch")
    entries = classes.select("node", held.alias("held"), F.explode("sketch").alias("value"))
    counts = entries.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = entries.join(counts, "value")
    own = Window.partitionBy("node", "held")
    ranked = shared.select(
        "*", F.row_number().over(own.orderBy("holders", "value")).alias("place"),
        F.count("*").over(own).alias("n_shared"), F.sum("holders").over(own).alias("weight"),
    )
    return ranked.where(F.col("place") <= F.col("n_shared") - least_common(F.col("held")) + 1).select("value", "node", "weight")


def _reach(shared: Column, n: Column) -> Column:
    """Size of the largest set that may be similar to one of n, if they have at most so many shingles in common."""
    return F.floor((100 + SIMILAR_PCT) * shared / SIMILAR_PCT) - n


def _with_reach(sets: DataFrame) -> DataFrame:
    """(node, n, reach) of the classes that can have a link; reach is the largest set that may be similar to theirs.

    With s shingles shared with others, a set of n is similar to one of m only if 100 * s >= SIMILAR_PCT * (n + m - s).
    """
    entries = sets.select("node", F.size("shingles").alias("n"), F.explode("shingles").alias("value"))
    held = entries.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1").select("value")
    shared = entries.join(held, "value").groupBy("node", "n").agg(F.count("*").alias("shared"))
    return shared.select("node", "n", _reach(F.col("shared"), F.col("n")).alias("reach")).where(100 * F.col("reach") >= SIMILAR_PCT * F.col("n"))


def _crowd_reaches(lists: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, reaches): by large component that a class shares a list with, its reach into that component.

    The shingles that it has in common with all members together bound what it has in common with any of
    them. One count thus ends the comparison of a class with a whole group of near copies.
    """
    members = stored(lists.select("component", "node").distinct(), "members")
    crowds = members.groupBy("component").agg(F.count("*").alias("size")).where(F.col("size") >= CROWD).select("component")
    crowded = members.join(crowds, "component", "left_semi")
    places = lists.join(crowds, "component", "left_semi").groupBy("value").agg(F.collect_set("component").alias("crowds"))
    # Most lists of a class hold the same crowds, so they are put together before they are told apart.
    met = lists.join(places, "value").groupBy("node", "component").agg(F.collect_set("crowds").alias("crowds"))
    near = met.select("node", "component", F.explode(F.array_distinct(F.flatten("crowds"))).alias("crowd")).where("component != crowd").select("node", "crowd")
    held = crowded.join(sets, "node").select(F.col("component").alias("crowd"), F.explode("shingles").alias("value")).distinct()
    own = near.join(sets, "node").select("node", "crowd", F.size("shingles").alias("n"), F.explode("shingles").alias("value"))
    common = own.join(held, ["crowd", "value"]).groupBy("node", "crowd").agg(F.count("*").alias("shared"), F.min("n").alias("n"))
    return common.groupBy("node").agg(F.map_from_entries(F.collect_list(F.struct("crowd", _reach(F.col("shared"), F.col("n"))))).alias("reaches"))


def _differences(lists: DataFrame, hubs: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, hub, excess, extra, marks) of the classes in the lists that have a hub.

    Two sets are similar if they differ in few enough shingles, which is a matter of their sizes. Both differ from
    a common hub, and they differ from each other in all these shingles but those where both deviate alike.
    excess is what a class's own differences exceed its part of the limit by. Each difference that any other class of
    that hub has too sets one bit of the marks, and extra counts those that met a bit already set. Two classes have
    at most as many differences in common as bits and the smaller extra. So near copies changed in places of
    their own need no comparison.
    """
    placed = lists.select("node").distinct().join(hubs.select("node", "hub"), "node")
    hub_sets = sets.select(F.col("node").alias("hub"), F.col("shingles").alias("hub_shingles"))
    both = placed.join(sets, "node").join(hub_sets, "hub")
    deviation = F.concat(F.array_except("shingles", "hub_shingles"), F.array_except("hub_shingles", "shingles"))
    both = stored(both.select("node", "hub", F.size("shingles").alias("n"), deviation.alias("differs")), "differences")
    entries = both.select("node", "hub", F.explode("differs").alias("value"))
    shared = entries.groupBy("hub", "value").agg(F.count("*").alias("holders")).where("holders > 1").select("hub", "value")
    marks = [F.expr(f"bit_or(if(pmod(value, {len(MARKS)}) = {i}, shiftleft(1L, int(pmod(shiftright(value, 8), 64))), 0L))").alias(m) for i, m in enumerate(MARKS)]
    held = entries.join(shared, ["hub", "value"]).groupBy("node").agg(F.count("*").alias("held"), *marks)
    extra = F.col("held") - sum(F.bit_count(m) for m in MARKS)
    excess = (100 + SIMILAR_PCT) * F.size("differs") - (100 - SIMILAR_PCT) * F.col("n")
    return both.join(held, "node", "left").select("node", F.col("hub").alias("common_hub"), excess.alias("excess"), *[F.coalesce(c, F.lit(0)).alias(n) for c, n in [(extra, "extra"), *zip(map(F.col, MARKS), MARKS)]])


def _pairs_between_components(lists: DataFrame) -> DataFrame:
    """The pairs (a, b) of different components that share a list and may be similar by their sizes and reaches.

    A pair that shares several lists comes from the one of smallest value only, so near copies with
    hundreds of lists in common don't multiply it.
    """
    lists = lists.withColumn("values", F.collect_list("value").over(Window.partitionBy("node")))
    a, b = lists.alias("a"), lists.alias("b")
    fit = "a.value = b.value AND a.component < b.component AND a.n <= b.reach AND b.n <= a.reach"
    if "reaches" in lists.columns:
        fit += " AND a.n <= coalesce(b.reaches[a.component], b.reach) AND b.n <= coalesce(a.reaches[b.component], a.reach)"
    if "common_hub" in lists.columns:
        alike = " + ".join(["least(a.extra, b.extra)", *(f"bit_count(a.{m} & b.{m})" for m in MARKS)])
        fit += f" AND coalesce(a.common_hub != b.common_hub OR a.excess + b.excess <= {2 * (100 + SIMILAR_PCT)} * ({alike}), true)"
    once = F.array_min(F.array_intersect("a.values", "b.values")) == F.col("a.value")
    return a.join(b, F.expr(fit) & once).select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))


def _links(classes: DataFrame, docs: DataFrame) -> DataFrame | None:
    """Confirmed pairs of classes that connect all linked classes; None if there are none."""
    classes = _linkable(classes)
    lists = stored(_inverted_lists(classes), "inverted-lists")
    wanted = stored(lists.select("node").distinct(), "candidates")
    sets = stored(with_shingles(docs.join(wanted, docs["doc_id"] == wanted["node"], "left_semi")).select(F.col("doc_id").alias("node"), "shingles").distinct(), "shingle-sets")
    classes = stored(classes.join(wanted, "node", "left_semi"), "candidate-classes")
    lists = lists.join(stored(_with_reach(sets), "reaches"), "node").withColumn("component", F.col("node"))
    bounds = lists.groupBy("value").agg(F.min("n").alias("least"), F.max("reach").alias("most"))
    lists = stored(lists.join(bounds, "value").where("reach >= least AND n <= most").drop("least", "most"), "inverted-lists")
    first = lists.agg(F.count_distinct("node").alias("classes"), F.count("*").alias("entries")).first()
    found, own_hubs, budget = None, None, PAIRS_PER_ENTRY * first.classes
    while True:
        per_part = lists.groupBy("value", "component").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"))
        per_list = per_part.groupBy("value").agg(
            F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("own"), F.count("*").alias("parts"), F.bit_xor("members").alias("members")
        ).where("parts > 1")
        # Every shingle of a shared passage has the same members; one of these lists is enough.
        open_lists = stored(per_list.groupBy("n", "own", "members").agg(F.min("value").alias("value")), "open-lists")
        left = open_lists.agg(F.sum("n").alias("entries"), F.sum((F.col("n") * F.col("n") - F.col("own")) / 2).alias("pairs")).first()
        if not left.entries:
            return found
        lists = lists.join(open_lists.select("value"), "value", "left_semi")
        if left.pairs <= budget:
            if found is not None:
                lists = stored(lists, "last-lists")
                lists = lists.join(stored(_crowd_reaches(lists, sets), "crowd-reaches"), "node", "left")
                lists = lists.join(stored(_differences(lists, own_hubs, sets), "hub-differences"), "node", "left")
            links = _confirmed(_pairs_between_components(lists), classes, sets)
            return links if found is None else found.unionByName(links)
        budget = max(budget, PAIRS_PER_ENTRY * first.entries) * MORE_PAIRS
        # The first hubs share most with others; should another round be needed, it tries others.
        order = F.col("weight") if found is None else F.xxhash64("node", F.lit(budget))
        hubs = lists.groupBy("value").agg(F.max(F.struct(order.alias("order"), "node", "component")).alias("hub"))
        # A class is compared with the hub that it meets in most lists.
        met = lists.join(hubs, "value").groupBy("node", "component", "hub.node", "hub.component").agg(F.count("*").alias("n")).toDF("node", "component", "hub", "hub_component", "n")
        own_hubs = stored(met.groupBy("node", "component").agg(F.max(F.struct("n", "hub", "hub_component")).alias("h")).select("node", "component", "h.hub", "h.hub_component"), "own-hubs")
        pairs = own_hubs.where("component != hub_component").select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b")).distinct()
        links = _confirmed(pairs, classes, sets)
        parts = components(links if found is None else found.unionByName(links))
        # A component is as well described by links to its smallest node.
        found = parts.select(F.col("node").alias("a"), F.col("component").alias("b"))
        rest = lists.select("value", "node", "weight", "n", "reach")
        rest = rest.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
        lists = stored(rest, "inverted-lists")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per input row: doc_id, n_shingles, component_id and kept.

    component_id is the smallest doc_id that links of the wanted similarity reach, the row's own
    included; kept is true where it is the row's own. Null or wordless texts have no shingles and no
    links. Rows that share a doc_id are versions of one document and fall into one group. A row
    without a doc_id takes the group of an equal text; with none it has a null component and is kept.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    digest = [F.size("shingles").cast("long").alias("n_shingles"), F.xxhash64("shingles").alias("h1"), F.hash("shingles").alias("h2")]
    rows = stored(with_shingles(docs).select("doc_id", *digest, F.slice("shingles", 1, SKETCH_SIZE).alias("sketch")), "sketches")
    same = ["n_shingles", "h1", "h2"]
    # An empty set is linked with nothing: each such row is a class of its own.
    groups = rows.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("node"), F.first("sketch").alias("sketch"))
    groups = stored(groups, "equal-sets")
    classes = groups.where("node IS NOT NULL").select("node", "n_shingles", "sketch")
    links = _links(classes, docs)
    # Rows of one doc_id with different texts are linked by that id.
    versions = rows.where("n_shingles > 0 AND doc_id IS NOT NULL").join(groups.drop("sketch"), same).where("doc_id != node")
    repeated = rows.groupBy("doc_id").agg(F.count_distinct("h1").alias("texts")).where("texts > 1")
    by_id = versions.join(repeated, "doc_id", "left_semi").select(F.col("node").alias("a"), F.col("doc_id").alias("b"))
    edges = by_id if links is None else links.unionByName(by_id)
    parts = components(stored(edges, "edges"))
    placed = rows.select("doc_id", *same).join(groups.drop("sketch"), same, "left").withColumn("node", F.coalesce("node", "doc_id"))
    placed = placed.join(parts, "node", "left").withColumn("component_id", F.coalesce("component", "node"))
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())
    return placed.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def keep_one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """docs with one row of each near-duplicate group; repeated rows stay once.

    Rows are told apart by key and text, so a missing or repeated key is no obstacle.
    """
    marked = docs.withColumn("_row", F.xxhash64(F.col(key), F.col(text)))
    wanted = stored(near_duplicate_groups(marked, "_row", text).where("kept").select(F.col("doc_id").alias("_row")).distinct(), "kept-rows")
    return marked.join(wanted, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every stored document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
