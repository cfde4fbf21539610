"""Violations of the agents' design in a small log that is made up for the test."""

from tracemill.operators.agent_design import design_violations


def test_each_violation_is_listed(spark):
    events = [("order_agent", "process_order"), ("order_agent", "offer_refund"), ("user", None), ("barista_agent", None),
              ("barista_agent", "transfer_to_order_agent"), ("customer_service_agent", "get_order"),
              ("order_agent", "Get_order"), ("inventory_agent", "transfer_order"), ("other_agent", "fly")]
    rows = [("c", f"e{i}", f"2026-03-01T{10 + i // 2}:0{i}:00.000", "2026-03-02T00:00:00.000", agent, "execute_tool", tool)
            for i, (agent, tool) in enumerate(events)]
    log = spark.createDataFrame(rows + rows[:4], "case_id string, identity_id string, time_timestamp string, "
                                "time_finished string, org_resource string, concept_name string, tool string")
    assert sorted(tuple(r) for r in design_violations(log).collect()) == [
        ("e1", "tool", "c", "order_agent", "offer_refund"), ("e3", "handover", "c", "order_agent", "barista_agent"),
        ("e6", "tool", "c", "order_agent", "Get_order"), ("e7", "tool", "c", "inventory_agent", "transfer_order")]
