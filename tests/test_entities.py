"""Entity extraction on hand-built articles with the dump's odd shapes."""

from __future__ import annotations

from pyspark.sql import functions as F

from infolens.functions.infobox import attribute, entity_type
from infolens.plans import cities, corpus, films, skyscrapers
from tests.conftest import article, articles_df, entity, field, infobox, section

COMMUNE = "Infobox Commune de France"


def odd_articles(spark):
    rows = [
        entity(1, COMMUNE, {"Code postal": "01230", "Superficie": "12,30 km 2",
                            "Maire Mandat": "Albert Bob 2020 -"}, name="Ain"),
        # A repeated label: the first field wins; an unnamed field is skipped.
        article(2, "Bé", [infobox(COMMUNE, [section([
            field(None, "Bé"), field("Code postal", "3333 4444"), field("Code postal", "9999")])])]),
        # The label only in a second section, and a second infobox: both ignored.
        article(3, "Cé", [infobox(COMMUNE, [section([field("Pays", "France")]),
                                            section([field("Superficie", "5 km2")])]),
                          infobox(COMMUNE, [section([field("Superficie", "7 km2")])])]),
        # The wanted type only in second place: not a commune.
        article(4, "Dé", [infobox("Infobox Localité", [section([])]),
                          infobox(COMMUNE, [section([field("Superficie", "7 km2")])])]),
        article(5, "Empty", []),
        article(6, "Null", None),
        # An infobox without sections, and an id above 2^31.
        article(2**33, "Big", [infobox(COMMUNE, None)]),
        # A repeated article.
        entity(1, COMMUNE, {"Code postal": "01230"}, name="Ain"),
    ]
    return articles_df(spark, rows)


def test_entity_type_and_attribute_edges(spark):
    df = odd_articles(spark)
    got = df.select("identifier", entity_type().alias("t"), attribute("Code postal").alias("cp"),
                    attribute("Superficie").alias("sup")).collect()
    by_row = [(r.identifier, r.t, r.cp, r.sup) for r in got]
    assert by_row == [
        (1, COMMUNE, "01230", "12,30 km 2"),
        (2, COMMUNE, "3333 4444", None),
        (3, COMMUNE, None, None),
        (4, "Infobox Localité", None, None),
        (5, None, None, None),
        (6, None, None, None),
        (2**33, COMMUNE, None, None),
        (1, COMMUNE, "01230", None),
    ]


def test_city_stats_keeps_every_commune_row(spark):
    out = cities.city_stats(odd_articles(spark)).orderBy("id", "area_km2").collect()
    assert [r.id for r in out] == [1, 1, 2, 3, 2**33]
    first = [r for r in out if r.id == 1 and r.area_km2 is not None][0]
    assert (first.postal_code, first.area_km2, first.mayor) == ("01230", 12.3, "Albert Bob")


def test_city_index_sorted_by_code_point(spark):
    rows = [entity(i, COMMUNE, {}, name=n) for i, n in
            enumerate(["Zèbre", "Ébène", "abc", "Abc", "Abc"], start=1)]
    out = corpus.entity_index(articles_df(spark, rows)).collect()
    assert [(r.name, r.id) for r in out] == [("Abc", 4), ("Abc", 5), ("Zèbre", 1), ("abc", 3),
                                             ("Ébène", 2)]


def test_listed_ids_fetch_any_type_and_keep_missing(spark):
    arts = articles_df(spark, [
        entity(10, COMMUNE, {"Code postal": "75001"}, name="Paris"),
        entity(11, "Infobox Localité", {"Code postal": "11111"}, name="Village"),
        entity(10, COMMUNE, {"Code postal": "75002"}, name="Paris"),
    ])
    listed = spark.createDataFrame(
        [(10, "Paris"), (10, "Paris"), (10, "Paris "), (11, None), (99, "Ghost")], "id bigint, name string")
    out = sorted((r.id, r.name, r.postal_code) for r in cities.city_stats_for_ids(arts, listed).collect())
    # (10, Paris) and (10, 'Paris ') are two distinct pairs, each meeting two article rows.
    assert out == sorted([(10, "Paris", "75001"), (10, "Paris", "75002"),
                          (10, "Paris", "75001"), (10, "Paris", "75002"),
                          (11, "Village", "11111"), (99, None, None)])


def test_first_rows_is_a_bounded_sorted_extract(spark):
    rows = [entity(i, COMMUNE, {"Code postal": str(i)}) for i in range(30, 0, -1)]
    out = cities.first_rows(cities.city_stats(articles_df(spark, rows)), 20).collect()
    assert [r.id for r in out] == list(range(1, 21))


def test_films_drop_rows_without_duration(spark):
    film = "Infobox Cinéma (film)"
    arts = articles_df(spark, [
        entity(1, film, {"Durée": "95 minutes", "Genre": "Drame, romance", "Pays de production": "France Italie"}),
        entity(2, film, {"Durée": "95 min", "Genre": "Comédie"}),
        entity(3, film, {"Durée": "1 heure 30 minutes"}),
    ])
    out = sorted(tuple(r) for r in films.films(arts).collect())
    assert out == [(1, "article 1", "France", "drame", 95), (3, "article 3", None, "unknown", 30)]


def test_skyscrapers_translate_exactly_and_keep_missing_heights(spark):
    tower = "Infobox Gratte-ciel"
    arts = articles_df(spark, [
        entity(1, tower, {"Pays": "Émirats", "Hauteur": "Toit : 318,7 m"}),
        entity(2, tower, {"Pays": "émirats", "Hauteur": "100 m"}),
        entity(3, tower, {"Pays": "Émirats"}),
        entity(4, tower, {"Hauteur": "50 m"}),
    ])
    countries = spark.createDataFrame([("AE", "Emirates", "Émirats"), ("NA", "Namibia", "Namibie")],
                                      "code string, english string, french string")
    b = skyscrapers.buildings(arts, countries)
    assert sorted((r.id, r.country, r.height) for r in b.collect()) == [
        (1, "Emirates", 318.7), (3, "Emirates", None)]
    s = skyscrapers.skyscraper_stats(b).collect()
    assert [tuple(r) for r in s] == [("Emirates", 2, 318.7, 318.7, 318.7)]


def test_label_coverage_matches_brute_force(spark):
    rows = [
        entity(1, "T", {"a": "x", "b": None}),
        article(2, "two", [infobox("T", [section([field("a", None), field("a", "y"), field(None, "z")])])]),
        entity(3, "U", {"a": "x"}),
        article(4, "none", None),
        entity(1, "T", {"a": "x", "b": None}),
    ]
    out = {(r.infobox1_name, r.label): (r.n_articles, r.n_with_value)
           for r in corpus.label_coverage(articles_df(spark, rows)).collect()}
    assert out == {("T", "a"): (3, 2), ("T", "b"): (2, 0), ("U", "a"): (1, 1)}


def test_corpus_laws(spark):
    import datetime as dt
    rows = [
        article(1, "a", None, n_chars=10, created=dt.datetime(2024, 7, 1)),
        article(2, "b", [], n_chars=None, created=None, modified=dt.datetime(2020, 1, 5)),
        article(2, "b", [infobox("T", [])], n_chars=5),
    ]
    df = articles_df(spark, rows)
    stats = corpus.corpus_stats(df).first()
    assert (stats.total_char, stats.avg_char_per_article, stats.n_articles) == (15, 7.5, 3)
    counts = corpus.infobox_counts(df).collect()
    assert [(r.infobox1_name, r.n_articles) for r in counts] == [(None, 2), ("T", 1)]
    timeline = corpus.creation_timeline(df).collect()
    assert [(r.q_created, r.n_articles) for r in timeline] == [("", 2), ("2024-Q3", 1)]
    fallback = corpus.creation_timeline(df, fallback_to_modified=True).collect()
    assert [(r.q_created, r.n_articles) for r in fallback] == [("", 1), ("2020-Q1", 1), ("2024-Q3", 1)]
    assert sum(r.n_articles for r in counts) == stats.n_articles == sum(r.n_articles for r in timeline)


def test_stage_round_trip(spark, tmp_path):
    df = odd_articles(spark)
    path = str(tmp_path / "staged")
    corpus.write_staged(df, path)
    back = corpus.read_staged(spark, path)
    expected = corpus.stage_articles(df)
    assert back.schema == expected.schema
    assert sorted(map(str, back.collect())) == sorted(map(str, expected.collect()))
    # Empty and null infobox arrays stay apart.
    kinds = {r.identifier: r.infoboxes for r in back.where(F.col("identifier").isin(5, 6)).collect()}
    assert kinds == {5: [], 6: None}


def test_family_partitioned_stage_prunes_and_keeps_results(spark, tmp_path):
    df = odd_articles(spark)
    path = str(tmp_path / "staged_families")
    corpus.write_staged(df, path, families=[COMMUNE])
    staged = corpus.read_staged(spark, path, families=True)
    assert sorted(map(str, cities.city_stats(staged).collect())) == \
        sorted(map(str, cities.city_stats(df).collect()))
    other = corpus.of_type(staged, "Infobox Localité")
    assert [r.identifier for r in other.collect()] == [4]
    plan = other._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "family" in plan


def test_generic_extraction_and_rules(spark):
    from infolens.functions import normalise as N
    from infolens.plans.entities import extract_entities, normalise
    arts = articles_df(spark, [entity(1, "Infobox Lac", {"Superficie": "12,30 km 2", "Pays": "France"}),
                               entity(2, "Infobox Lac", {"Pays": "Italie"})])
    lakes = extract_entities(arts, "Infobox Lac", {"area_text": "Superficie", "country": "Pays"})
    typed = normalise(lakes, {"area_km2": ("area_text", N.area),
                              "country_upper": ("country", F.upper)})
    assert sorted(tuple(r) for r in typed.collect()) == [
        (1, "article 1", "12,30 km 2", "France", 12.3, "FRANCE"),
        (2, "article 2", None, "Italie", None, "ITALIE")]


def test_matching_with_a_distance_cap_and_best_per_group(spark):
    from infolens.operators.matching import best_per_group, nearest_by_prefix
    ref = spark.createDataFrame([("Nigéria",), ("Niger",)], "french string")
    keys = spark.createDataFrame([("Nigérian",), ("Nigxxxxxxxx",)], "k string")
    capped = {r.k: (r.french, r.distance) for r in nearest_by_prefix(keys, "k", ref, "french", max_distance=2).collect()}
    assert capped == {"Nigérian": ("Nigéria", 1)}
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), ("a", 1, "b"), ("c", 5, "z")], "g string, d int, n string")
    best = best_per_group(df, ["g"], [F.col("d"), F.col("n")])
    assert sorted(tuple(r) for r in best.collect()) == [("a", 1, "b"), ("c", 5, "z")]


def test_latest_revisions_and_repeats(spark):
    import datetime as dt
    d1, d2 = dt.datetime(2020, 1, 1), dt.datetime(2024, 1, 1)
    rows = [
        article(1, "old", None, n_chars=5, modified=d1),
        article(1, "new", None, n_chars=3, modified=d2),
        article(1, "new", None, n_chars=3, modified=d2),          # exact copy
        article(2, "undated", None, n_chars=1, modified=None),
        article(2, "dated", None, n_chars=1, modified=d1),
        article(3, "alone", None, n_chars=None, modified=None),
    ]
    nameless = articles_df(spark, [article(None, "a", modified=d1), article(None, "b", modified=d2)])
    assert [(r.name, r.n_rows) for r in corpus.latest_revisions(nameless).collect()] == [("b", 2)]
    df = articles_df(spark, rows)
    latest = {r.identifier: (r.name, r.n_rows) for r in corpus.latest_revisions(df).collect()}
    assert latest == {1: ("new", 3), 2: ("dated", 2), 3: ("alone", 1)}
    reps = [tuple(r) for r in corpus.repeated_articles(df).collect()]
    assert reps == [(1, 3, 2, d2), (2, 2, 2, d1)]


def test_density_consistency(spark):
    rows = spark.createDataFrame(
        [(1, "a", 1000, 10.0, 100.0), (2, "b", 1000, 10.0, 90.0), (3, "c", None, 10.0, 5.0),
         (4, "d", 10, 0.0, 5.0), (5, "e", 10, 1.0, 0.0)],
        "id bigint, name string, population int, area_km2 double, density_km2 double")
    out = [(r.id, round(r.relative_gap, 4)) for r in cities.density_consistency(rows).collect()]
    assert out == [(2, 0.1111)]


def test_size_distribution(spark):
    rows = [article(i, "a", None, n_chars=n) for i, n in enumerate([0, 1, 2, 3, 4, 1023, 1024, 1025, None])]
    out = [tuple(r) for r in corpus.size_distribution(articles_df(spark, rows)).collect()]
    assert out == [(None, None, 1, 11.111), (0, 2, 2, 22.222), (2, 4, 2, 22.222), (4, 8, 1, 11.111),
                   (512, 1024, 1, 11.111), (1024, 2048, 2, 22.222)]


def test_listed_ids_with_a_hot_id_fan_out_without_shuffling_the_corpus(spark):
    rows = [entity(7, COMMUNE, {"Code postal": f"{i:05d}"}, name="Hot") for i in range(500)]
    rows += [entity(i, COMMUNE, {"Code postal": "1"}) for i in range(8, 40)]
    arts = articles_df(spark, rows)
    listed = spark.createDataFrame([(7, "Hot"), (7, "Hot "), (7, "Hot"), (8, None), (999, "gone")],
                                   "id bigint, name string")
    out = cities.city_stats_for_ids(arts, listed)
    got = out.collect()
    assert sum(1 for r in got if r.id == 7) == 1000
    assert [r.name for r in got if r.id == 999] == [None]
    # The article rows meet the list through a broadcast; only id lists are shuffled
    # (for the distinct ids and the anti-join of listed ids without an article).
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert all("LeftAnti" in line for line in plan.splitlines() if "SortMergeJoin" in line)
