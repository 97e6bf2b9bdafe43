"""Looking at physical plans."""

import re


def get_executed_plan(rows) -> str:
    return (
        rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


def exchanged_columns(rows) -> set[str]:
    """The columns that the plan shuffles or broadcasts."""
    return set().union(*columns_per_exchange(rows))


def columns_per_exchange(rows) -> list[set[str]]:
    """The columns of each shuffle or broadcast in the plan."""
    explain = rows.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(rows._jdf.queryExecution(), "formatted")
    inputs = re.findall(r"\) (?:Broadcast)?Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def count_shuffled_rows(rows) -> int:
    """How many rows the plan shuffled when it was collected."""

    def below(node) -> int:
        name, children = node.nodeName(), node.children()
        if name.endswith("QueryStage"):
            return below(node.plan())
        own = (
            node.longMetric("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return own + sum(below(children.apply(n)) for n in range(children.size()))

    return below(rows._jdf.queryExecution().executedPlan().executedPlan())
