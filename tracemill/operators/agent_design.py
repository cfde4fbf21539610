"""Agents that act against their design: tools they were not given and handovers they cannot make."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemill.operators.eventlog import LOG_ORDER, dedup_log, hour_of_ms_text
from tracemill.operators.sequence import with_neighbours

# The coffee shop's agents with their tools, and the agents that each can hand over to.
AGENT_TOOLS = {
    "order_agent": ["get_order", "process_order", "calculate_total"],
    "inventory_agent": ["get_order", "check_inventory", "update_stock", "get_alternatives"],
    "barista_agent": ["get_order", "prepare_order", "remake_order_item", "estimate_prep_time"],
    "customer_service_agent": ["get_order", "offer_refund", "offer_partial_refund"],
}
AGENT_TRANSFERS = {
    "order_agent": ["inventory_agent", "customer_service_agent"],
    "inventory_agent": ["barista_agent", "customer_service_agent"],
    "barista_agent": ["customer_service_agent"],
    "customer_service_agent": ["order_agent", "inventory_agent", "barista_agent"],
}


def design_violations(log: DataFrame, tools: Mapping[str, Iterable[str]] = AGENT_TOOLS,
                      transfers: Mapping[str, Iterable[str]] = AGENT_TRANSFERS) -> DataFrame:
    """One row per event and kind of violation: event_id, kind, case_id, agent, target.

    ``tool``: an agent used a tool (target) it does not have; hand-off tools and calls without a tool's name are
    fine. ``handover``: work went from one agent to another (target) it cannot transfer to. Only events of the agents
    in ``tools`` are judged, the others being left out of the order of work as well.
    """
    def among(pairs, first, second):
        return F.array(first, second).isin(
            [F.array(F.lit(a), F.lit(b)) for a, known in pairs.items() for b in known])

    judged = dedup_log(log.where(F.col("org_resource").isin(list(tools))).select(
        "case_id", *LOG_ORDER, "org_resource", "concept_name", "tool"))
    events = with_neighbours(judged, "case_id", LOG_ORDER, hour_of_ms_text(), ["org_resource"], next_col=None).withColumn(
        "before", F.col("_prev.org_resource"))
    wrong_tool = (F.col("concept_name") == "execute_tool") & F.col("tool").isNotNull() & ~F.col("tool").startswith(
        "transfer_to_") & ~among(tools, "org_resource", "tool")
    wrong_handover = F.col("before").isNotNull() & (F.col("before") != F.col("org_resource")) & ~among(
        transfers, "before", "org_resource")
    found = F.array_compact(F.array(
        F.when(wrong_tool, F.struct(F.lit("tool").alias("kind"), F.col("org_resource").alias("agent"),
                                    F.col("tool").alias("target"))),
        F.when(wrong_handover, F.struct(F.lit("handover").alias("kind"), F.col("before").alias("agent"),
                                        F.col("org_resource").alias("target")))))
    return events.select(F.col("identity_id").alias("event_id"), "case_id", F.inline(found)).select(
        "event_id", "kind", "case_id", "agent", "target")
