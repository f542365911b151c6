"""Reading the dump as JSON lines, CSV round trips and single-file extracts."""

from __future__ import annotations

import glob
import json
import os

from infolens import jobs
from infolens.sources import tables as io


def make_json_folder(spark, data_root, tmp_path):
    """The sf0.001 tables with articles as JSON lines (plus undeclared keys and
    one malformed line) and countries as headered CSV."""
    src = os.path.join(data_root, "sf0.001")
    folder = tmp_path / "json_tables"
    folder.mkdir()
    arts = spark.read.parquet(os.path.join(src, "articles.parquet"))
    arts.write.json(str(folder / "articles.jsonl"))
    extra = folder / "articles.jsonl" / "part-extra.json"
    extra.write_text('{"identifier": 7, "name": "Extra", "abstract": "undeclared", "sections": [1]}\n'
                     '{"identifier": 8, "name": "cut off\n', encoding="utf-8")
    countries = spark.read.parquet(os.path.join(src, "countries.parquet"))
    io.write_table(countries, str(folder / "countries.csv"))
    for t in ("requested_cities", "feed_messages"):
        os.symlink(os.path.join(src, f"{t}.parquet"), folder / f"{t}.parquet")
    return str(folder), src


def test_json_dump_gives_the_same_results(spark, data_root, tmp_path):
    folder, src = make_json_folder(spark, data_root, tmp_path)
    for job in ("footballer_stats", "city_stats", "skyscraper_stats", "film_stats_by_genre_country"):
        a = sorted(map(tuple, getattr(jobs, job)(spark, folder).collect()), key=repr)
        b = sorted(map(tuple, getattr(jobs, job)(spark, src).collect()), key=repr)
        assert a == b, job
    counts = {r.infobox1_name: r.n_articles for r in jobs.infobox_counts(spark, folder).collect()}
    base = {r.infobox1_name: r.n_articles for r in jobs.infobox_counts(spark, src).collect()}
    # The extra article and the malformed line (a row of NULLs) have no infobox.
    assert counts[None] == base[None] + 2
    dropped = io.read_articles(spark, os.path.join(folder, "articles.jsonl"), "json", mode="DROPMALFORMED")
    assert dropped.count() == spark.read.parquet(os.path.join(src, "articles.parquet")).count() + 1


def test_csv_round_trip_and_single_file(spark, tmp_path):
    df = spark.createDataFrame([(1, "a, b", None), (2, 'quote "x"', 1.5)], "id bigint, s string, d double")
    io.write_table(df, str(tmp_path / "t"))
    back = io.read_table(spark, str(tmp_path / "t"), df.schema, "csv")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    io.write_single_csv(df.orderBy("id"), str(tmp_path / "one"))
    files = glob.glob(str(tmp_path / "one" / "*.csv"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        assert fh.readline().strip() == "id,s,d"


def test_reports_build_on_registered_views(spark):
    from infolens.sources.tables import register_tables
    stats = spark.createDataFrame([("A", 3), ("B", 5)], "country string, n_skyscrapers bigint")
    register_tables(spark, {"skyscrapers": stats})
    out = spark.sql("SELECT country FROM skyscrapers WHERE n_skyscrapers > :n", args={"n": 4}).collect()
    assert [r.country for r in out] == ["B"]


def test_cli_runs_a_job_and_reports_time(spark, data_root, tmp_path, capsys):
    from infolens.cli import main
    out = tmp_path / "counts"
    main(["run", "infobox_counts", "--data", os.path.join(data_root, "sf0.001"), "--out", str(out)])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["job"] == "infobox_counts" and report["seconds"] > 0
    assert glob.glob(str(out / "*.csv"))


def test_deferred_section_parsing_gives_the_same_results(spark, data_root, tmp_path):
    from infolens.plans import cities, corpus, football
    folder, src = make_json_folder(spark, data_root, tmp_path)
    typed = jobs.articles(spark, folder)
    deferred = jobs.articles(spark, folder, defer_parts=True)
    assert dict(deferred.dtypes)["infoboxes"].startswith("array<struct<name:string,type:string,has_parts:string")
    countries = jobs.countries(spark, folder)
    for build in (cities.city_stats, football.footballers, corpus.infobox_counts, corpus.label_coverage,
                  lambda a: football.footballer_stats(football.footballers(a), countries),
                  lambda a: cities.city_stats_for_ids(a, jobs.requested_cities(spark, folder)),
                  corpus.stage_articles):
        a = sorted(map(repr, build(typed).collect()))
        b = sorted(map(repr, build(deferred).collect()))
        assert a == b


def test_report_sql_over_registered_summary_views(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    names = jobs.register_report_views(spark, folder)
    assert names == ["articles_dates", "films", "films_by_genre", "footballer_stats", "general_stats",
                     "skyscrapers"]
    sql_top = spark.sql("""
        SELECT genre, CAST(sum(n_movies) AS BIGINT) AS n_movies FROM films
        GROUP BY genre ORDER BY n_movies DESC, genre LIMIT :n""", args={"n": 5})
    assert [tuple(r) for r in sql_top.collect()] == [tuple(r) for r in jobs.movies_top_genres(spark, folder).collect()]
    total = spark.sql("SELECT n_articles FROM general_stats").first()[0]
    assert total == jobs.corpus_stats(spark, folder).first().n_articles


def test_jobs_read_a_staged_folder(spark, data_root, tmp_path):
    from infolens.cli import main
    from infolens.plans.corpus import COMMUNE
    src = os.path.join(data_root, "sf0.001")
    staged = tmp_path / "staged"
    staged.mkdir()
    main(["stage", "--data", src, "--out", str(staged / "articles.parquet"), "--families", COMMUNE])
    for t in ("countries", "requested_cities", "feed_messages"):
        os.symlink(os.path.join(src, f"{t}.parquet"), staged / f"{t}.parquet")
    arts = jobs.articles(spark, str(staged))
    assert "family" in arts.columns and "infobox1_name" in arts.columns
    for job in ("city_stats", "footballer_stats", "infobox_counts", "corpus_stats", "creation_timeline",
                "city_stats_for_listed_ids", "infobox_label_coverage", "skyscraper_stats"):
        a = sorted(map(repr, getattr(jobs, job)(spark, str(staged)).collect()))
        b = sorted(map(repr, getattr(jobs, job)(spark, src).collect()))
        assert a == b, job


def test_cli_passes_typed_parameters(spark, data_root, tmp_path, capsys):
    from infolens.cli import main
    out = tmp_path / "top"
    main(["run", "skyscrapers_top_countries", "--data", os.path.join(data_root, "sf0.01"),
          "--out", str(out), "--param", "limit=2"])
    rows = spark.read.option("header", True).csv(str(out)).collect()
    assert len(rows) == 2
