"""Identity resolution for people with multiple party IDs, for example after a rehire."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.operators.graph import connected_components
from crewledger.operators.joins import skew_join
from crewledger.sources.workspace import checkpoint


def resolve_identity_clusters(assignments: DataFrame) -> DataFrame:
    """Cluster party IDs that share a login or a person record, directly or transitively.

    Each party is linked only to the lowest party ID with the same login or record, so a shared service
    login adds one edge per party rather than one per pair. Most parties have no edges and are
    excluded from the graph.
    """
    party_assignments = assignments.filter("party_id IS NOT NULL")
    identifiers = (
        party_assignments.selectExpr(
            "party_id AS src",
            "explode(array('login ' || login, 'person ' || person_id)) AS mark",
        )
        .dropna()
        .distinct()
    )
    shared_identifiers = (
        identifiers.groupBy("mark")
        .agg(F.expr("min(src) AS dst"), F.expr("count(*) AS parties"))
        .filter("parties > 1")
    )
    components = connected_components(
        skew_join(identifiers, shared_identifiers, ["mark"])
    ).withColumnRenamed("node", "party_id")
    members = checkpoint(
        skew_join(
            party_assignments.select("party_id", "login").distinct(),
            components,
            ["party_id"],
            "left",
        ).selectExpr("party_id", "login", "coalesce(component, party_id) AS component")
    )
    clusters = members.groupBy("component").agg(
        F.expr("min(party_id) AS cluster_id"),
        F.expr("count(DISTINCT party_id) AS party_count"),
        F.expr("count(DISTINCT login) AS login_count"),
    )
    return skew_join(
        members.select("party_id", "component").distinct(), clusters, ["component"]
    ).drop("component")
