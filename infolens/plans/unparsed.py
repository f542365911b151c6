"""Infobox texts that the normalisation rules cannot read, to show where the rules need extending."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from infolens.functions import normalise as N
from infolens.functions.infobox import attribute, with_typed_parts
from infolens.plans.corpus import COMMUNE, with_entity_type
from infolens.plans.films import FILM
from infolens.plans.football import FOOTBALLER
from infolens.plans.skyscrapers import SKYSCRAPER

# Article type -> field label -> the rule that reads it. A rule with several results is
# judged by its main one.
RULES = {
    COMMUNE: {
        "Code postal": N.postal_code,
        "Population municipale": N.population,
        "Densité": N.density,
        "Superficie": N.area,
        "Coordonnées": lambda c: N.coordinates(c).getField("lat"),
        "Maire Mandat": lambda c: N.mandate(c).getField("mayor"),
    },
    FOOTBALLER: {"Taille": N.person_height},
    FILM: {"Durée": N.film_duration},
    SKYSCRAPER: {"Hauteur": N.building_height},
}


def unparsed_values(articles: DataFrame) -> DataFrame:
    """Each unreadable text per type and label with the number of article rows that have it.

    One scan reads all types. Readable texts are dropped where they are read, so only the
    others are grouped.
    """
    typed = with_typed_parts(with_entity_type(articles).where(F.col("infobox1_name").isin(list(RULES))))

    def unread(label, rule):
        value = attribute(label)
        return F.when(value.isNotNull() & rule(value).isNull(),
                      F.struct(F.lit(label).alias("label"), value.alias("value")))

    by_type = [F.when(F.col("infobox1_name") == name, F.array(*[unread(*r) for r in rules.items()]))
               for name, rules in RULES.items()]
    found = typed.select("infobox1_name", F.explode(F.array_compact(F.coalesce(*by_type))).alias("f"))
    return (found.groupBy("infobox1_name", F.col("f.label").alias("label"), F.col("f.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("n_articles"))
            .orderBy("infobox1_name", "label", F.desc("n_articles"), "value"))


def unparsed_shapes(values: DataFrame, limit: int = 10) -> DataFrame:
    """The commonest shapes of unreadable texts per type and label, each with an example.

    A shape has 9 for every run of digits and a for every run of letters, so texts that one new
    pattern could read fall together.
    """
    shape = F.regexp_replace(F.regexp_replace("value", r"\d+", "9"), r"\p{L}+", "a")
    shapes = values.groupBy("infobox1_name", "label", shape.alias("shape")).agg(
        F.sum("n_articles").alias("n_articles"), F.count(F.lit(1)).alias("n_values"),
        F.min("value").alias("example"))
    order = Window.partitionBy("infobox1_name", "label").orderBy(F.desc("n_articles"), "shape")
    return (shapes.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
            .orderBy("infobox1_name", "label", "rank"))
