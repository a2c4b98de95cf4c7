"""Reference SQL of the queries, in DuckDB's dialect, for testing the Spark plans.

Each query has a ``NAME.sql`` file beside the module that builds it.  The SQL
states what the query returns in the plainest form (a distinct count stays a
distinct count, a NOT EXISTS stays a NOT EXISTS), over views named after the
five raw tables.  A file may read the result of other queries by their names;
:func:`reference_sql` inlines those as common table expressions.  The tokens
``$as_of`` and ``$loaded_at`` stand for the run parameters.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources
from string import Template

_PACKAGES = ("bankmarts.operators", "bankmarts.plans", "bankmarts.streaming")

_CUSTOMER_STAGING = ("account_kpis", "transaction_kpis", "complaint_kpis", "top_spend_category")
_PACKAGE_STAGING = ("package_customer_kpis", "package_complaint_kpis")

# Queries whose SQL reads other queries' results, by name.
USES: dict[str, tuple[str, ...]] = {
    "top_spend_category": ("customer_category_spend",),
    "customer_360": _CUSTOMER_STAGING,
    "complaint_churn_risk": ("complaint_kpis",),
    "engagement_status": ("transaction_kpis",),
    "top_customers_per_segment": ("customer_360",),
    "customer_class_matrix": ("customer_360",),
    "top_customers_by_aum": ("customer_360",),
    "valuable_customers_at_risk": ("customer_360",),
    "closed_customers_with_activity": ("transaction_kpis",),
    "layer_row_counts": (*_CUSTOMER_STAGING, "customer_360"),
    "monthly_segment_flows": ("enriched_transactions",),
    "digital_share": ("enriched_transactions",),
    "monthly_flows_by_year": ("enriched_transactions",),
    "monthly_region_flows": ("enriched_transactions",),
    "monthly_package_flows": ("enriched_transactions",),
    "package_performance": _PACKAGE_STAGING,
    "performance_tier": _PACKAGE_STAGING,
    "recurring_revenue": ("package_customer_kpis",),
    "churn_rate": ("package_customer_kpis",),
    "complaints_per_customer": _PACKAGE_STAGING,
    "refresh_all_marts": (
        "customer_360", "package_performance", "monthly_segment_flows", *_CUSTOMER_STAGING, *_PACKAGE_STAGING,
        "enriched_transactions",
    ),
    "refresh_customer_360": ("customer_360",),
    "refresh_package_performance": ("package_performance",),
    "refresh_monthly_segment_flows": ("monthly_segment_flows",),
    "streaming_monthly_segment_flows": ("monthly_segment_flows",),
    "streaming_enriched_transactions": ("enriched_transactions",),
    "streaming_transaction_kpis": ("transaction_kpis",),
}


def _text(name: str) -> str:
    for package in _PACKAGES:
        path = resources.files(package).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text(encoding="utf-8").strip().rstrip(";")
    raise KeyError(f"no reference SQL for {name!r}")


def has_reference_sql(name: str) -> bool:
    """Whether query ``name`` has a reference SQL file."""
    try:
        _text(name)
    except KeyError:
        return False
    return True


def _dependencies(name: str) -> list[str]:
    ordered: list[str] = []

    def visit(current: str) -> None:
        for dep in USES.get(current, ()):
            visit(dep)
            if dep not in ordered:
                ordered.append(dep)

    visit(name)
    return ordered


def reference_sql(name: str, as_of: dt.date | str, loaded_at: dt.datetime | str) -> str:
    """The complete DuckDB SQL of query ``name`` for the given run parameters."""
    values = {
        "as_of": str(as_of),
        "loaded_at": loaded_at.isoformat(sep=" ") if isinstance(loaded_at, dt.datetime) else str(loaded_at),
    }
    deps = _dependencies(name)
    body = _text(name)
    if deps:
        ctes = ",\n".join(f"{dep} AS (\n{_text(dep)}\n)" for dep in deps)
        body = f"WITH {ctes}\n{body}"
    return Template(body).substitute(values)
