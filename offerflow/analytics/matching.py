"""Entity resolution for employer name and job title variants that the exact merge key treats as distinct."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerflow.functions.columns import most_frequent
from offerflow.functions.identity import FINGERPRINT_COLUMNS, fingerprint
from offerflow.functions.text import employer_form, is_missing, normalize_words, words
from offerflow.operators.graphs import connected_components, with_component
from offerflow.operators.offers import deduplicate_offers
from offerflow.operators.shuffles import join_skewed
from offerflow.operators.similarity import one_edit_links, spanning_links
from offerflow.sources.workspace import materialize

# Shorter names that differ by one character are too often different employers.
MIN_FUZZY_MATCH_LENGTH = 8
TITLE_SIMILARITY_THRESHOLD = Fraction(3, 4)

# Titles of up to this many words are matched on their token subsets (at most 576 per title), and longer ones
# with a join. This threshold only selects the strategy and does not affect results.
_SHORT_TITLE_WORDS = 15


def cluster_employer_names(scraped: DataFrame) -> DataFrame:
    """Map each employer name to its cluster's most frequent name and number of ``spellings``.

    Names match if they are equal or one edit apart after normalizing case, accents, punctuation and legal form.
    Clusters are the connected components of these matches.
    """
    normalized_name = F.col("form")
    names = (
        scraped.filter(~is_missing("empresa"))
        .groupBy("empresa")
        .agg(F.count("*").alias("rows"), F.min("row_id").alias("name_id"))
        .withColumn("form", employer_form("empresa"))
        # Names that normalize to an empty string must not match each other, so give each a unique key.
        .withColumn(
            "owner", F.when(normalized_name == "", F.col("name_id")).otherwise(0)
        )
    )
    names = materialize(names, "employers")
    nodes = names.groupBy("form", "owner").agg(F.min("name_id").alias("node"))
    edges = one_edit_links(
        nodes.filter(F.length(normalized_name) >= MIN_FUZZY_MATCH_LENGTH).select(
            "node", normalized_name.alias("text")
        )
    )
    members = join_skewed(names, with_component(nodes, edges), ["form", "owner"])
    clusters = members.groupBy("component").agg(
        most_frequent("empresa", "rows").alias("group_name"),
        F.count("*").alias("spellings"),
    )
    return join_skewed(members, clusters, ["component"]).select(
        "empresa", "group_name", "spellings"
    )


def _build_title_token_sets(scraped: DataFrame) -> DataFrame:
    """Return each offer's title tokens as ``items`` and its employer and province blocking key as ``block``.

    Offers with no employer or no title tokens get a unique blocking key.
    """
    is_matchable = (F.col("employer") != "") & (F.size("items") > 0)
    blocking_key = F.concat_ws("|", "employer", normalize_words("provincia"))
    return (
        deduplicate_offers(scraped, "empresa", "provincia", "oferta_empleo")
        .withColumn(
            "employer", F.when(~is_missing("empresa"), normalize_words("empresa"))
        )
        .withColumn("items", F.sort_array(F.array_distinct(words("oferta_empleo"))))
        .select(
            "offer_id",
            F.when(is_matchable, blocking_key)
            .otherwise(F.col("offer_id").cast("string"))
            .alias("block"),
            "items",
        )
    )


def cluster_vacancies(
    scraped: DataFrame, short_title_words: int = _SHORT_TITLE_WORDS
) -> DataFrame:
    """Cluster offers for the same vacancy, returning each offer's cluster id (lowest ``offer_id``) and cluster size.

    Offers with the same employer and province match if their titles share at least 75% of their tokens.
    Those with identical token sets are collapsed into one node first.
    """
    offers = materialize(_build_title_token_sets(scraped), "titles")
    title_fingerprint = fingerprint("block", "items")
    # Shuffle the tokens as a single string, which is half the size of an array.
    nodes = offers.groupBy("block", F.array_join("items", " ").alias("items")).agg(
        F.min("offer_id").alias("node"), F.count("*").alias("offers")
    )
    nodes = materialize(
        nodes.withColumn("items", F.array_remove(F.split("items", " "), "")),
        "title-nodes",
    )
    components = connected_components(
        spanning_links(nodes, TITLE_SIMILARITY_THRESHOLD, short_title_words)
    )
    # Unmatched offers are singleton clusters, so they can skip the aggregation and the join back.
    members = (
        nodes.select("node", "offers", *title_fingerprint)
        .join(components, "node", "left")
        .filter(F.isnotnull("component") | (F.col("offers") > 1))
    )
    members = materialize(
        members.withColumn("component", F.coalesce("component", "node")),
        "cluster-members",
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.sum("offers").alias("cluster_size")
    )
    cluster_lookup = join_skewed(members, clusters, ["component"])
    return join_skewed(
        offers.select("offer_id", *title_fingerprint),
        cluster_lookup,
        FINGERPRINT_COLUMNS,
        "left",
    ).select(
        "offer_id",
        F.coalesce("cluster_id", "offer_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )
