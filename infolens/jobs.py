"""Job entry points: each takes a SparkSession and a folder of Parquet tables
(``articles``, ``countries``, ``requested_cities``, ``feed_messages``) and
returns the job's result as a DataFrame.

Batch jobs are lazy plans over the tables. Feed jobs read the messages as a
stream, run it over everything available into a folder under the session's
checkpoint root (``spark.checkpoint.dir``), and return that folder read as a
table, so the result is exactly what the streaming sink committed.
"""

from __future__ import annotations

import logging
import os
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from infolens import schemas
from infolens.plans import cities as C
from infolens.plans import corpus
from infolens.plans import facts as FA
from infolens.plans import films as FI
from infolens.plans import football as FO
from infolens.plans import profiles as PR
from infolens.plans import reports as R
from infolens.plans import skyscrapers as S
from infolens.plans import unparsed as U
from infolens.plans.entities import extract_entities
from infolens.session import checkpoint_root, stream_state_partitions, work_folder
from infolens.sources import tables as io
from infolens.sources.feed import feed_file_stream
from infolens.streaming import changes as CH
from infolens.streaming import late as LA
from infolens.streaming import offsets as OF
from infolens.streaming import pages as PG
from infolens.streaming import runner
from infolens.streaming import sessions as SE
from infolens.streaming import windows as W

log = logging.getLogger("infolens")

# Field labels extracted by the generic entity job: a commune's administrative
# facts, which the city table does not carry.
COMMUNE_ADMIN_LABELS = {"country": "Pays", "region": "Région", "department": "Département",
                        "insee_code": "Code commune", "demonym": "Gentilé", "altitude": "Altitude"}


def _utc(spark: SparkSession) -> SparkSession:
    """Quarter labels and window bounds are UTC; of keys repeated in a message the last counts."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def articles(spark: SparkSession, data_dir: str, defer_parts: bool = False) -> DataFrame:
    """The article dump: ``articles.parquet`` (raw or staged by ``stage``), or a
    JSON-lines ``articles.jsonl``.

    With ``defer_parts`` the infobox sections are read as raw JSON text and
    parsed only for the articles a job keeps.
    """
    path, fmt = io.find_table(_utc(spark), data_dir, "articles")
    if fmt == "parquet":
        stored = spark.read.parquet(path).schema.fieldNames()
        if "infobox1_name" in stored:
            # A staged table: type column (and family folders) let jobs skip data.
            return corpus.read_staged(spark, path, families="family" in stored)
    schema = schemas.ARTICLE_TEXT_PARTS if defer_parts else schemas.ARTICLE
    return io.read_articles(spark, path, fmt, schema=schema)


def countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return io.read_countries(spark, *io.find_table(spark, data_dir, "countries"))


def requested_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return io.read_requested_cities(spark, *io.find_table(spark, data_dir, "requested_cities"))


def feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored feed messages, read as a batch table.

    Parsing message bodies is the costly step. When the stored table reads as
    fewer partitions than Spark has cores (a few large row groups), the raw
    messages are spread round-robin first so the parse uses every core; a
    large feed already reads as many partitions and is left as is.
    """
    messages = io.read_feed_messages(_utc(spark), *io.find_table(spark, data_dir, "feed_messages"))
    cores = spark.sparkContext.defaultParallelism
    if messages.rdd.getNumPartitions() < cores:
        messages = messages.repartition(cores)
    return messages


def feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored feed messages, read as a stream."""
    path, fmt = io.find_table(_utc(spark), data_dir, "feed_messages")
    return feed_file_stream(spark, path, fmt)


def _summary(df: DataFrame) -> DataFrame:
    """Materialise a small summary once (checkpointed under the checkpoint root)
    so report queries that read it several times scan the corpus once."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


# Corpus

def stage_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the dump as Parquet with the type as a column; returns the stored table."""
    path = os.path.join(work_folder(spark, "staged_articles"), "articles")
    corpus.write_staged(articles(spark, data_dir), path)
    return corpus.read_staged(spark, path)


def infobox_counts(spark, data_dir):
    """Article rows per first-infobox name, largest first; no infobox is the NULL group."""
    return corpus.infobox_counts(articles(spark, data_dir))


def infoboxes_per_article(spark, data_dir):
    """Article rows by number of infoboxes; a missing list (NULL) is told from an empty one."""
    return corpus.infoboxes_per_article(articles(spark, data_dir))


def corpus_stats(spark, data_dir):
    """Total characters, mean characters per article and the number of article rows."""
    return corpus.corpus_stats(articles(spark, data_dir))


def article_size_distribution(spark, data_dir):
    """Articles per power-of-two range of character count, with percent share."""
    return corpus.size_distribution(articles(spark, data_dir))


def creation_timeline(spark, data_dir):
    """Article rows per creation quarter (2024-Q3); undated rows in the '' bucket."""
    return corpus.creation_timeline(articles(spark, data_dir))


def creation_timeline_with_fallback(spark, data_dir):
    """As creation_timeline, the modification date standing in for a missing creation date."""
    return corpus.creation_timeline(articles(spark, data_dir), fallback_to_modified=True)


def city_index(spark, data_dir, sort: bool = True):
    """Identifiers and names of the commune articles, by name then id.

    A global sort samples its input before shuffling it, which would read and
    parse the dump twice; the narrow (id, name) list is materialised first so
    the dump is read once."""
    index = corpus.entity_index(articles(spark, data_dir), corpus.COMMUNE, sort=False)
    return _summary(index).orderBy("name", "id") if sort else index


def infobox_label_coverage(spark, data_dir):
    """Per type and field label, the article rows whose first section has it, and how many have a value."""
    return corpus.label_coverage(articles(spark, data_dir))


def entity_attributes(spark, data_dir, type_name: str = corpus.COMMUNE,
                      labels: dict[str, str] | None = None):
    """Any type's labelled fields as text columns (default: commune administration)."""
    return extract_entities(articles(spark, data_dir), type_name, labels or COMMUNE_ADMIN_LABELS)


def latest_articles(spark, data_dir):
    """One row per identifier: its latest revision, with how many rows it had."""
    return corpus.latest_revisions(articles(spark, data_dir))


def repeated_articles(spark, data_dir):
    """Identifiers present more than once, with their rows and distinct revisions."""
    return corpus.repeated_articles(articles(spark, data_dir))


def infobox_facts(spark, data_dir, out: str | None = None):
    """Every infobox field of the dump as one row, written to ``out`` with a folder per infobox type."""
    path = out or os.path.join(work_folder(spark, "infobox_facts"), "facts")
    FA.write_facts(articles(spark, data_dir), path)
    return FA.read_facts(spark, path)


# Communes

def raw_city_fields(spark, data_dir):
    """Raw text of the commune fields the city table parses."""
    return C.raw_city_fields(articles(spark, data_dir))


def city_stats(spark, data_dir):
    """The typed commune table: mayor, postal code, population, density, coordinates, area."""
    return C.city_stats(articles(spark, data_dir))


def city_stats_for_listed_ids(spark, data_dir):
    """City columns for a kept list of ids; listed ids without an article keep a row of NULLs."""
    return C.city_stats_for_ids(articles(spark, data_dir), requested_cities(spark, data_dir))


def city_stats_extract(spark, data_dir):
    """The first twenty rows of the commune table by id."""
    return C.first_rows(C.city_stats(articles(spark, data_dir)), 20)


def city_density_consistency(spark, data_dir, tolerance: float = 0.05):
    """Communes whose stated density is off population / area by more than 5 %."""
    return C.density_consistency(C.city_stats(articles(spark, data_dir)), tolerance)


def normalise_postal_code(spark, data_dir):
    """Postal code of each commune: the first number, as text."""
    return C.postal_codes(articles(spark, data_dir))


def normalise_population(spark, data_dir):
    """Population and census year of each commune."""
    return C.populations(articles(spark, data_dir))


def normalise_density(spark, data_dir):
    """Density of each commune in inhabitants per km²."""
    return C.densities(articles(spark, data_dir))


def normalise_area(spark, data_dir):
    """Area of each commune in km²."""
    return C.areas(articles(spark, data_dir))


def normalise_mandate(spark, data_dir):
    """Mayor's name, mandate start and end year of each commune."""
    return C.mandates(articles(spark, data_dir))


def normalise_coordinates(spark, data_dir):
    """Signed decimal latitude and longitude of each commune."""
    return C.coordinates(articles(spark, data_dir))


def department_stats(spark, data_dir):
    """Communes, population, area and density per department, repeated articles counted once."""
    return C.department_stats(articles(spark, data_dir))


def unparsed_values(spark, data_dir):
    """Infobox texts that no rule reads, with how often each occurs."""
    return U.unparsed_values(articles(spark, data_dir))


def unparsed_shapes(spark, data_dir, limit: int = 10):
    """The commonest shapes of infobox texts that no rule reads, with an example of each."""
    return U.unparsed_shapes(U.unparsed_values(articles(spark, data_dir)), limit)


# Films

def films(spark, data_dir):
    """The film table: title, first country, first genre and duration, for films with a duration."""
    return FI.films(articles(spark, data_dir))


def normalise_film_duration(spark, data_dir):
    """Running time of each film in minutes."""
    return FI.durations(articles(spark, data_dir))


def primary_genre(spark, data_dir):
    """First genre word of each film, lower-cased; 'unknown' when missing."""
    return FI.genres(articles(spark, data_dir))


def primary_country(spark, data_dir):
    """First production-country word of each film."""
    return FI.countries(articles(spark, data_dir))


def film_stats_by_genre(spark, data_dir):
    """Film durations per genre: count, quartiles, extremes, mean, median."""
    return FI.stats_by_genre(films(spark, data_dir))


def film_stats_by_genre_staged(spark, data_dir):
    """The genre summary made from the staged table alone; the log tells its time and that of the
    same summary from the nested dump."""
    base = work_folder(spark, "film_stats_by_genre_staged")
    corpus.write_staged(articles(spark, data_dir), os.path.join(base, "articles.parquet"))
    seconds = {}
    for source, folder in (("nested dump", data_dir), ("staged table", base)):
        start = time.perf_counter()
        summary = _summary(film_stats_by_genre(spark, folder))
        seconds[source] = round(time.perf_counter() - start, 3)
    log.warning("film_stats_by_genre: seconds %s", seconds)
    return summary


def film_stats_by_country(spark, data_dir):
    """Film durations per first production country: count, quartiles, extremes."""
    return FI.stats_by_country(films(spark, data_dir))


def film_stats_by_genre_country(spark, data_dir):
    """The report's film table: durations per genre and country, without unknown countries or 'Afrique'."""
    return FI.stats_by_genre_country(films(spark, data_dir))


def film_duration_quartiles_exact(spark, data_dir):
    """Exact lower and upper duration quartiles per genre."""
    return FI.exact_quartiles_by_genre(films(spark, data_dir))


def film_countries(spark, data_dir):
    """Distinct countries of the report's film table."""
    return R.distinct_values(film_stats_by_genre_country(spark, data_dir), "country")


def movies_top_genres(spark, data_dir, limit: int = 5):
    """Genres with the most films (top ten, then cut to ``limit``)."""
    return R.top_genres(film_stats_by_genre_country(spark, data_dir), limit)


def movies_top_countries(spark, data_dir, limit: int = 5):
    """Countries with the most films, cut to ``limit``."""
    return R.top_countries(film_stats_by_genre_country(spark, data_dir), limit)


def movies_by_genre_country(spark, data_dir, genre: str = "%", genre_limit: int = 5,
                            country_limit: int = 5):
    """Film-table cells in the top genres and top countries whose genre matches a pattern."""
    table = _summary(film_stats_by_genre_country(spark, data_dir))
    return R.genre_country_cells(table, genre, genre_limit, country_limit)


def total_movies(spark, data_dir, genre: str = "%", genre_limit: int = 5, country_limit: int = 5):
    """Films in the current genre-by-country selection."""
    cells = movies_by_genre_country(spark, data_dir, genre, genre_limit, country_limit)
    return R.total(cells, "n_movies")


def boxplot_films_by_genre(spark, data_dir, limit: int = 5):
    """Duration summaries of the top genres, capitalised, by median descending."""
    film_rows = _summary(films(spark, data_dir))
    return R.genre_boxplot(FI.stats_by_genre(film_rows), FI.stats_by_genre_country(film_rows), limit)


# Footballers

def footballers(spark, data_dir):
    """The typed player table: team, position, nationality, height, foot, death, alive."""
    return FO.footballers(articles(spark, data_dir))


def normalise_person_height(spark, data_dir):
    """Height of each player in metres."""
    return FO.person_heights(articles(spark, data_dir))


def normalise_foot(spark, data_dir):
    """Strong foot of each player as left, right or both."""
    return FO.feet(articles(spark, data_dir))


def nationality_country_match(spark, data_dir):
    """Nearest country for each distinct nationality token."""
    return FO.nationality_matches(footballers(spark, data_dir), countries(spark, data_dir))


def unmatched_nationalities(spark, data_dir):
    """Nationality tokens that match no country, with their players and the nearest country name."""
    return FO.unmatched_nationalities(footballers(spark, data_dir), countries(spark, data_dir))


def footballer_stats(spark, data_dir):
    """Players and mean height per matched country and foot."""
    return FO.footballer_stats(footballers(spark, data_dir), countries(spark, data_dir))


def footballer_stats_row_weighted(spark, data_dir):
    """Footballer statistics with each group mean weighted by all its players."""
    return FO.footballer_stats(footballers(spark, data_dir), countries(spark, data_dir),
                               weight="rows")


def football_countries(spark, data_dir):
    """Distinct countries of the footballer statistics."""
    return R.distinct_values(footballer_stats(spark, data_dir), "country_ref")


def football_right_vs_left(spark, data_dir):
    """Percent right-footed among left- and right-footed players per country."""
    return R.right_foot_share(footballer_stats(spark, data_dir))


def football_selected_data(spark, data_dir, country: str = "%", foot: str | None = "%",
                           limit: int = 5):
    """Largest footballer cells matching country and foot patterns, with their right-foot share."""
    stats = _summary(footballer_stats(spark, data_dir))
    return R.football_selection(stats, country, foot, limit)


def football_selection_total(spark, data_dir, country: str = "%", foot: str | None = "%",
                             limit: int = 5):
    """Players in the current football selection."""
    return R.total(football_selected_data(spark, data_dir, country, foot, limit), "n_players")


# Skyscrapers

def normalise_building_height(spark, data_dir):
    """Height of each skyscraper in metres."""
    return S.building_heights(articles(spark, data_dir))


def skyscraper_buildings(spark, data_dir):
    """Skyscrapers with their height and English country name."""
    return S.buildings(articles(spark, data_dir), countries(spark, data_dir))


def skyscraper_stats(spark, data_dir):
    """Skyscrapers and height summary per English country name."""
    return S.skyscraper_stats(skyscraper_buildings(spark, data_dir))


def skyscrapers_top_countries(spark, data_dir, limit: int = 5):
    """Countries with the most skyscrapers, cut to ``limit``."""
    return R.top_skyscraper_countries(skyscraper_stats(spark, data_dir), limit)


def skyscrapers_selection_total(spark, data_dir, limit: int = 5):
    """Skyscrapers in the top-country selection."""
    return R.total(skyscrapers_top_countries(spark, data_dir, limit), "n_skyscrapers",
                   "skyscrapers_total")


def skyscrapers_top_country_rows(spark, data_dir, limit: int = 5):
    """Full statistics rows of the top countries, largest first."""
    return R.top_skyscraper_rows(_summary(skyscraper_stats(spark, data_dir)), limit)


def skyscraper_search_with_totals(spark, data_dir, limit: int = 5, text: str = ""):
    """Top-country rows containing a search text, then a totals row."""
    return R.search_with_totals(skyscrapers_top_country_rows(spark, data_dir, limit), text)


# Report headline numbers

def report_headline_stats(spark, data_dir):
    """The report's headline numbers: articles, characters, mean characters."""
    return R.headline_stats(corpus_stats(spark, data_dir))


def report_article_dates(spark, data_dir):
    """Articles per creation quarter, without the undated bucket."""
    return R.dated_quarters(creation_timeline(spark, data_dir))


# Report views

REPORT_VIEWS = {
    "general_stats": corpus_stats,
    "articles_dates": creation_timeline,
    "footballer_stats": footballer_stats,
    "films_by_genre": film_stats_by_genre,
    "films": film_stats_by_genre_country,
    "skyscrapers": skyscraper_stats,
}


# The column of each of these tables that counts articles, players, films or buildings.
COUNT_COLUMNS = {"general_stats": "n_articles", "articles_dates": "n_articles",
                 "footballer_stats": "n_players", "films_by_genre": "n_movies", "films": "n_movies",
                 "skyscrapers": "n_skyscrapers"}


def _store_report_input(spark: SparkSession, data_dir: str, base: str) -> None:
    """Read the dump once and store what the report's tables need of it in ``base``."""
    corpus.report_articles(articles(spark, data_dir), [FO.FOOTBALLER, FI.FILM, S.SKYSCRAPER]).write.parquet(
        os.path.join(base, "articles.parquet"))
    countries(spark, data_dir).write.parquet(os.path.join(base, "countries.parquet"))


def country_profiles(spark, data_dir, out: str | None = None):
    """Footballers, films and skyscrapers of every country, also written to ``out`` as a headered
    CSV folder, overwriting. The dump is read once for all three."""
    base = work_folder(spark, "country_profiles")
    _store_report_input(spark, data_dir, base)
    profiles = _summary(PR.country_profiles(footballers(spark, base), films(spark, base),
                                            skyscraper_stats(spark, base), countries(spark, base)))
    io.write_table(profiles.orderBy("country"), out or os.path.join(base, "out"))
    return profiles.orderBy("country")


def refresh_report_tables(spark, data_dir, out: str | None = None):
    """Write all six report tables as headered CSV folders under ``out``, overwriting, and
    return for each its rows and what they count.

    The dump is read once: what the report needs of it is stored under the checkpoint root, and
    the tables are made from that. Counts are observed while a table is written. The run
    fails before the other tables change if the first two disagree on the number of articles.
    """
    base = work_folder(spark, "refresh_report_tables")
    out = out or os.path.join(base, "out")
    _store_report_input(spark, data_dir, base)
    written = []
    for name, job in REPORT_VIEWS.items():
        seen = Observation(name)
        table = job(spark, base).observe(seen, F.count(F.lit(1)).alias("n_rows"),
                                         F.coalesce(F.sum(COUNT_COLUMNS[name]), F.lit(0)).alias("n_counted"))
        io.write_table(table, os.path.join(out, name))
        written.append((name, seen.get["n_rows"], seen.get["n_counted"]))
        if name == "articles_dates" and written[0][2] != written[1][2]:
            raise ValueError(f"general_stats counts {written[0][2]} articles, articles_dates {written[1][2]}")
    return spark.createDataFrame(written, "table_name string, n_rows long, n_counted long")


def register_report_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Compute the report's summary tables once (checkpointed) and expose them
    as temporary views, so report SQL with named parameters runs on them:
    ``spark.sql("SELECT ... FROM films WHERE genre LIKE :g", args={"g": "%"})``."""
    tables = {name: _summary(job(spark, data_dir)) for name, job in REPORT_VIEWS.items()}
    io.register_tables(spark, tables)
    return sorted(tables)


# Change feed

def _stream_table(spark: SparkSession, stream: DataFrame, name: str) -> DataFrame:
    """Run ``stream`` over all available input into a new folder and read it back."""
    base = work_folder(spark, name)
    runner.run_to_end(runner.start_file_sink(stream, os.path.join(base, "out"),
                                             os.path.join(base, "checkpoint"), fmt="parquet",
                                             available_now=True))
    return spark.read.schema(stream.schema).parquet(os.path.join(base, "out"))


def _update_table(spark: SparkSession, stream: DataFrame, name: str, keys: list[str],
                  folder: str | None = None) -> DataFrame:
    """Bring a table of running aggregates up to date with all available input and read it.
    With a ``folder`` of an earlier run, that run's table is carried on."""
    base = folder or work_folder(spark, name)
    path = os.path.join(base, "out")
    runner.run_to_end(runner.start_update_table(
        stream, path, os.path.join(base, "checkpoint"), available_now=True, keys=keys,
        partitions=stream_state_partitions(spark)))
    return runner.latest_updates(spark, path, keys, stream.schema)


def normalise_changes(spark, data_dir):
    """Forwarded record of each readable change message (stream); unreadable or
    meta-less messages are stored beside them with their offsets and the reason."""
    both = _stream_table(spark, CH.records_and_rejects(feed_stream(spark, data_dir)), "normalise_changes")
    return both.where("reason IS NULL").select("record.*")


def change_record_rejects(spark, data_dir):
    """Messages the record normaliser sets aside, with the reason (stream)."""
    return _stream_table(spark, CH.record_rejects(feed_stream(spark, data_dir)), "record_rejects")


def publish_changes(spark, data_dir):
    """Topic records for the forwarded changes: key, JSON value, header (stream)."""
    records = CH.topic_records(CH.change_records(feed_stream(spark, data_dir)))
    return _stream_table(spark, records, "publish_changes")


def parse_changes(spark, data_dir):
    """Typed change events (stream); messages that cannot be typed are stored beside them."""
    both = _stream_table(spark, CH.changes_and_rejects(feed_stream(spark, data_dir)), "parse_changes")
    return both.where("reason IS NULL").select("record.*")


def change_rejects(spark, data_dir):
    """Messages that cannot be typed, with the reason (stream)."""
    return _stream_table(spark, CH.change_rejects(feed_stream(spark, data_dir)), "change_rejects")


def change_feed(spark, data_dir):
    """Stateless feed: id as text, title, server name, bot flag (stream)."""
    return _stream_table(spark, CH.change_feed(feed_stream(spark, data_dir)), "change_feed")


def change_log_lines(spark, data_dir):
    """One 'Title: …, User: …' line per message (stream)."""
    return _stream_table(spark, CH.change_log_lines(feed_stream(spark, data_dir)), "change_log_lines")


def raw_feed_tail(spark, data_dir):
    """Messages passed through unparsed (stream)."""
    raw = feed_stream(spark, data_dir).select("partition", "offset", "value")
    return _stream_table(spark, raw, "raw_feed_tail")


def _window_job(spark, data_dir, name, size="3 seconds", wikis=None, unit="s"):
    """Count events in windows. The feed is read and parsed once, into a table of events and
    rejected messages (``messages`` beside the output); the windows are counted on that."""
    base = work_folder(spark, name)
    stored, out, state = (os.path.join(base, f) for f in ("messages", "out", "checkpoint"))
    parsed = CH.events_and_rejects(feed_stream(spark, data_dir), unit)
    runner.run_to_end(runner.start_file_sink(parsed, stored, os.path.join(base, "messages_checkpoint"),
                                             fmt="parquet", available_now=True))
    events = spark.readStream.schema(parsed.schema).parquet(stored).where("reason IS NULL")
    counts = W.window_counts(events, size=size, delay="1 second", wikis=wikis)
    runner.run_to_end(runner.start_file_sink(counts, out, state, fmt="csv", available_now=True,
                                             partitions=stream_state_partitions(spark)))
    written = spark.read.schema(counts.schema).options(**io.CSV_READ).csv(out)
    counted = spark.read.schema(parsed.schema).parquet(stored).where("reason IS NULL")
    late = runner.late_event_count(counted, written, state, wikis)
    log.warning("%s: %d events dropped as late", name, late)
    return written


def edit_window_counts(spark, data_dir, unit: str = "s"):
    """Closed three-second windows per wiki under a one-second watermark (stream)."""
    return _window_job(spark, data_dir, "edit_window_counts", unit=unit)


def edit_window_counts_selected_wikis(spark, data_dir, unit: str = "s"):
    """Closed three-second windows of the English and French wikis (stream)."""
    return _window_job(spark, data_dir, "edit_window_counts_selected_wikis",
                       wikis=["enwiki", "frwiki"], unit=unit)


def edits_per_wiki_hourly(spark, data_dir, unit: str = "s"):
    """Closed one-hour windows per wiki (stream)."""
    return _window_job(spark, data_dir, "edits_per_wiki_hourly", size="1 hour", unit=unit)


def window_completeness(spark, data_dir, size: str = "3 seconds", unit: str = "s", folder: str | None = None):
    """Events counted and events dropped as late, per closed window and wiki (stream).
    With the ``folder`` of an earlier run the count goes on where that stopped."""
    path = os.path.join(folder or work_folder(spark, "window_completeness"), "out")
    runner.run_to_end(LA.start_counts_with_late(
        CH.events(feed_stream(spark, data_dir), unit), path, path + "_checkpoint", size,
        available_now=True, partitions=stream_state_partitions(spark)))
    return LA.window_completeness(spark, path)


def window_log_lines(spark, data_dir):
    """One log line per closed three-second window (stream)."""
    return W.window_log_lines(edit_window_counts(spark, data_dir))


def edits_by_subdomain(spark, data_dir, folder: str | None = None):
    """Running count per first server-name label, without commons and unknown servers (stream, update mode)."""
    counts = W.edits_by_subdomain(feed_stream(spark, data_dir))
    return _update_table(spark, counts, "edits_by_subdomain", ["country"], folder)


def deduplicated_feed(spark, data_dir, folder: str | None = None):
    """The feed with one message per event, the first that arrived (stream).

    Messages are parsed once and stored with their event key; a second stream over the keys
    keeps where each event's first message is. With the ``folder`` of an earlier run both
    streams go on where they stopped."""
    base = folder or work_folder(spark, "deduplicated_feed")
    stored = os.path.join(base, "messages")
    keyed = CH.with_event_key(feed_stream(spark, data_dir))
    runner.run_to_end(runner.start_file_sink(keyed, stored, os.path.join(base, "messages_checkpoint"),
                                             fmt="parquet", available_now=True))
    places = PG.first_places(spark.readStream.schema(keyed.schema).parquet(stored))
    first = _update_table(spark, places, "first_places", ["event"], os.path.join(base, "places"))
    return PG.first_messages(spark.read.schema(keyed.schema).parquet(stored), first)


def most_changed_pages_hourly(spark, data_dir, limit: int = 10, folder: str | None = None):
    """The pages with the most changes of each hour, late messages included (stream)."""
    counts = PG.hourly_page_counts(feed_stream(spark, data_dir))
    totals = _update_table(spark, counts, "page_counts", ["win_start", "wiki", "title"], folder)
    return PG.most_changed(totals, limit)


def pages_to_refresh(spark, data_dir, folder: str | None = None):
    """Pages changed in the feed since the dump stored them, or missing from it (stream and dump)."""
    changed = _update_table(spark, PG.last_changes(feed_stream(spark, data_dir)), "last_changes",
                            ["title"], folder)
    return PG.outdated_pages(changed, articles(spark, data_dir))


def page_edit_totals(spark, data_dir, folder: str | None = None):
    """Edits, first and last edit, last editor and length of every edited page (stream).

    One stream puts out each event once, a second keeps the totals. With the ``folder`` of an
    earlier run both go on where they stopped."""
    base = folder or work_folder(spark, "page_edit_totals")
    stored, partitions = os.path.join(base, "edits"), stream_state_partitions(spark)
    edits = PG.new_edits(CH.keyed_edits(feed_stream(spark, data_dir)))
    runner.run_to_end(runner.start_update_table(edits, stored, os.path.join(base, "edits_checkpoint"),
                                                available_now=True, partitions=partitions))
    if not io.exists(spark, stored):
        return spark.createDataFrame([], PG.page_totals(edits).schema)
    totals = PG.page_totals(spark.readStream.schema(edits.schema).parquet(os.path.join(stored, "batch_id=*")))
    path = os.path.join(base, "totals")
    runner.run_to_end(runner.start_whole_table(totals, path, os.path.join(base, "totals_checkpoint"),
                                               available_now=True, partitions=partitions))
    return runner.read_whole_table(spark, path, totals.schema)


def edit_sessions(spark, data_dir, pause: int = 3600, folder: str | None = None):
    """Each contributor's changes in sessions without a pause of more than ``pause`` seconds.
    The feed's events come through the streams of :func:`deduplicated_feed`."""
    changes = CH.user_changes(deduplicated_feed(spark, data_dir, folder))
    return SE.edit_sessions(_summary(changes), pause)


def missing_change_ranges(spark, data_dir, folder: str | None = None):
    """Stretches of source offsets from which no event reached the feed (stream)."""
    held = _update_table(spark, OF.held_offsets(feed_stream(spark, data_dir)), "held_offsets",
                         [*OF.SOURCE, "block"], folder)
    return OF.missing_ranges(held)


def bot_share_by_wiki(spark, data_dir):
    """Per wiki: typed change events, those made by bots, and the bots' share."""
    return W.bot_share(CH.parse_changes(feed_messages(spark, data_dir)))


def late_change_events(spark, data_dir):
    """Events that a continuous windowed count would drop as late, judged by the order of
    arrival. The typed events are checkpointed (written once
    to the checkpoint root) because the analysis reads them twice: for the
    running maximum within each arrival bucket and for the per-bucket maxima."""
    messages = feed_messages(spark, data_dir)
    checkpoint_root(spark)
    return W.late_events(CH.events(messages).checkpoint())
