"""End-to-end streaming pipeline from a landing directory to the tables that serve lookups."""

from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from offblock.functions.text import route_label
from offblock.operators.constraints import (
    filter_by_routes,
    find_at_risk_routes,
    find_violations,
)
from offblock.operators.facts import count_rows_by_date, upsert, with_delays
from offblock.operators.kpis import delay_by_route_day
from offblock.operators.receipts import (
    Uploads,
    get_accepted_rows,
    deduplicate_by_latest_upload,
    upload_order,
    reject_uploads,
)
from offblock.plans.transform import KPI_STREAM, create_tables
from offblock.schemas import AIRPORT_KPI, FACTS, ROUTE_KPI
from offblock.scratch import materialize_join_side, materialize
from offblock.sources.warehouse import Draft
from offblock.streaming.facts import update_route_kpis, update_airport_kpi
from offblock.streaming.intake import UPLOADED_FACTS, UploadIntake
from offblock.streaming.tables import ChangeSet


class UploadService(UploadIntake):
    """Upload ingestion that publishes both standard KPI tables together with the facts.

    The result is equivalent to loading and transforming each file sequentially. A file is therefore
    also rejected if it would give two airport pairs the same route label or overflow a route KPI.
    Rejected files do not block others. The warehouse must not contain facts from batch transforms.
    """

    name: ClassVar[str] = KPI_STREAM

    def catch_up(self, inbox: str) -> None:
        if self.warehouse.current().folders(FACTS):
            raise ValueError(
                f"The KPIs at {self.warehouse.location} belong to batch transforms."
            )
        create_tables(self.warehouse, (ROUTE_KPI, AIRPORT_KPI))
        super().catch_up(inbox)

    def judge(self, draft: Draft, uploads: Uploads) -> DataFrame:
        receipts_df = materialize_join_side(super().judge(draft, uploads), "receipts")
        facts = UPLOADED_FACTS.table.conform(
            with_delays(get_accepted_rows(uploads, receipts_df))
        )
        return reject_uploads(receipts_df, _find_sequential_rejections(draft, facts))

    def follow(self, change: ChangeSet) -> None:
        updates_by_table = {
            ROUTE_KPI: update_route_kpis(change).withColumn("route", route_label()),
            AIRPORT_KPI: update_airport_kpi(change).after,
        }
        draft, dates = change.draft, change.batch.dates
        for table, updates_df in updates_by_table.items():
            updates_df = materialize_join_side(table.conform(updates_df), "kpis")
            draft.replace(
                table, upsert(draft.read(table, dates), updates_df, table.key), dates
            )


def _find_sequential_rejections(draft: Draft, facts: DataFrame) -> dict[int, str]:
    """Map each upload in ``facts`` that violates a route KPI constraint to its rejection reason.

    Validation depends on earlier results, but only for the rare uploads that affect an at-risk
    route. Those uploads are validated sequentially, using only the legs on at-risk routes.
    """
    existing_df = draft.read(UPLOADED_FACTS.entries, count_rows_by_date(facts)).drop(
        "release"
    )
    at_risk_routes = find_at_risk_routes(existing_df.unionByName(facts))
    if at_risk_routes is None:
        return {}
    existing_df, incoming_df = (
        materialize(filter_by_routes(df, at_risk_routes), "at-risk")
        for df in (existing_df, facts)
    )
    uploads_df = (
        incoming_df.select("upload_id", "received_at")
        .distinct()
        .orderBy(upload_order())
    )

    accepted_ids, rejections = [], {}
    for upload_id, _ in uploads_df.collect():
        candidate_df = incoming_df.where(
            col("upload_id").isin(*accepted_ids, upload_id)
        )
        kpis_df = delay_by_route_day(
            deduplicate_by_latest_upload(existing_df.unionByName(candidate_df))
        )
        if (
            violation := find_violations(ROUTE_KPI, kpis_df)
            .agg(F.min("problem"))
            .first()[0]
        ):
            rejections[upload_id] = f"route_{violation}"
        else:
            accepted_ids.append(upload_id)
    return rejections
