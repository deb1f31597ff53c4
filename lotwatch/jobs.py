"""Job registry. Import jobs from this module or look them up by name."""

from lotwatch.models.base_price import base_price_model
from lotwatch.models.forecast import occupancy_forecast, occupancy_outlook
from lotwatch.models.recommendation import price_recommendation
from lotwatch.models.segments import lot_demand_segments
from lotwatch.models.sellout_risk import sellout_risk_model, sellout_risk_warnings
from lotwatch.plans.alerts.attachments import (
    price_update_csv_export,
    soldout_csv_export,
)
from lotwatch.plans.alerts.deactivations import (
    deactivated_children,
    deactivated_lots,
    deactivated_parents,
)
from lotwatch.plans.alerts.digest import alert_digest
from lotwatch.plans.alerts.message import alert_digest_html
from lotwatch.plans.alerts.overview import lot_alert_overview
from lotwatch.plans.alerts.price_updates import (
    price_update_detail,
    price_update_detail_shifted,
    price_update_summary,
)
from lotwatch.plans.alerts.run import alert_run, alert_run_message
from lotwatch.plans.alerts.soldout import (
    soldout_dates_by_location,
    soldout_detail,
    soldout_summary,
)
from lotwatch.plans.alerts.state import (
    run_state_advance,
    run_state_latest,
    window_cutoff,
)
from lotwatch.plans.catalog.attributes import attr_lookup, listing_attr_pivot
from lotwatch.plans.catalog.clocks import (
    schedule_windows_gmt,
    tz_local_to_utc,
    tz_utc_to_local,
)
from lotwatch.plans.catalog.directory import (
    airport_fanout,
    ascii_fold,
    listing_label,
    listing_pairs,
    lot_directory,
    scan_listing,
)
from lotwatch.plans.catalog.downtime import lot_downtime
from lotwatch.plans.catalog.hierarchy import (
    airport_markets,
    deactivation_cascade,
    listing_hierarchy_roots,
)
from lotwatch.plans.occupancy.lots import (
    attr_conditional_pick,
    availability_envelope,
    capacity_changes,
    lot_day_utilization,
    occupancy_trend,
    overbooked_lots,
)
from lotwatch.plans.occupancy.slots import booking_pace_curve, slot_utilization
from lotwatch.plans.occupancy.totals import (
    airport_daily_occupancy,
    occupancy_rollup,
    utilization_quantiles_approx,
)
from lotwatch.plans.pricing.edits import (
    occupancy_at_price_change,
    price_change_history,
    price_outliers,
    repriced_lots_approx,
)
from lotwatch.plans.pricing.market import (
    airport_price_position,
    booked_value_by_location,
    price_sensitivity_fit,
)
from lotwatch.plans.pricing.schedules import effective_daily_price, schedule_overlaps
from lotwatch.plans.quality.coverage import (
    alert_blind_spots,
    availability_gaps,
    dangling_references,
)
from lotwatch.plans.quality.feeds import (
    availability_feed_drift,
    feed_delay_quantiles_approx,
    heavy_schedules_approx,
)
from lotwatch.plans.quality.quarantine import availability_quarantine
from lotwatch.plans.soldout.actions import (
    overflow_relocation,
    soldout_alternatives,
    soldout_without_price_rise,
    stranded_bookings,
)
from lotwatch.plans.soldout.history import (
    soldout_alert_changes,
    soldout_streaks,
    top_soldout_lots_by_airport,
)
from lotwatch.plans.soldout.seasons import soldout_year_over_year
from lotwatch.plans.tuning.alert_volume import (
    price_updates_by_local_hour,
    soldout_lead_times,
    soldout_threshold_sweep,
)
from lotwatch.plans.tuning.replay import (
    deactivation_alert_delay,
    price_alert_backfill,
    price_alert_repeats,
    soldout_alert_backfill,
)
from lotwatch.plans.upkeep.availability import (
    availability_archive,
    availability_upsert,
    envelope_incremental_refresh,
)
from lotwatch.plans.upkeep.listings import listing_status_history, listing_upsert
from lotwatch.plans.upkeep.snapshot import source_snapshot_load
from lotwatch.sources.old_attachments import report_archive_import
from lotwatch.streaming.alerts import (
    deactivation_stream,
    price_update_stream,
    price_update_stream_watermarked,
)
from lotwatch.streaming.prices import (
    current_price_stream,
    price_activity_window_stream,
    repricing_session_stream,
)
from lotwatch.streaming.readings import (
    silent_feed_stream,
    slot_transition_stream,
    soldout_board_stream,
)
from lotwatch.streaming.responses import sellout_price_response_stream

JOBS_BY_TOPIC = {
    "Alerts": [
        price_update_csv_export,
        soldout_csv_export,
        deactivated_lots,
        deactivated_children,
        deactivated_parents,
        alert_digest,
        alert_digest_html,
        lot_alert_overview,
        price_update_detail,
        price_update_detail_shifted,
        price_update_summary,
        alert_run,
        alert_run_message,
        soldout_detail,
        soldout_summary,
        soldout_dates_by_location,
        run_state_advance,
        run_state_latest,
        window_cutoff,
    ],
    "Sold-out follow-ups": [
        soldout_without_price_rise,
        soldout_alternatives,
        stranded_bookings,
        overflow_relocation,
        soldout_streaks,
        top_soldout_lots_by_airport,
        soldout_alert_changes,
        soldout_year_over_year,
    ],
    "Occupancy": [
        availability_envelope,
        lot_day_utilization,
        attr_conditional_pick,
        occupancy_trend,
        overbooked_lots,
        capacity_changes,
        slot_utilization,
        booking_pace_curve,
        airport_daily_occupancy,
        utilization_quantiles_approx,
        occupancy_rollup,
    ],
    "Pricing": [
        price_change_history,
        price_outliers,
        occupancy_at_price_change,
        repriced_lots_approx,
        airport_price_position,
        booked_value_by_location,
        price_sensitivity_fit,
        effective_daily_price,
        schedule_overlaps,
    ],
    "Catalog": [
        listing_attr_pivot,
        attr_lookup,
        schedule_windows_gmt,
        tz_local_to_utc,
        tz_utc_to_local,
        scan_listing,
        listing_pairs,
        listing_label,
        ascii_fold,
        airport_fanout,
        lot_directory,
        listing_hierarchy_roots,
        deactivation_cascade,
        airport_markets,
        lot_downtime,
    ],
    "Data quality": [
        dangling_references,
        alert_blind_spots,
        availability_gaps,
        feed_delay_quantiles_approx,
        heavy_schedules_approx,
        availability_feed_drift,
        availability_quarantine,
    ],
    "Tuning": [
        soldout_threshold_sweep,
        price_updates_by_local_hour,
        soldout_lead_times,
        price_alert_backfill,
        price_alert_repeats,
        deactivation_alert_delay,
        soldout_alert_backfill,
    ],
    "Upkeep": [
        availability_upsert,
        envelope_incremental_refresh,
        availability_archive,
        listing_upsert,
        listing_status_history,
        source_snapshot_load,
        report_archive_import,
    ],
    "Streams": [
        price_update_stream,
        price_update_stream_watermarked,
        deactivation_stream,
        current_price_stream,
        price_activity_window_stream,
        repricing_session_stream,
        soldout_board_stream,
        slot_transition_stream,
        silent_feed_stream,
        sellout_price_response_stream,
    ],
    "Models": [
        base_price_model,
        occupancy_forecast,
        occupancy_outlook,
        price_recommendation,
        lot_demand_segments,
        sellout_risk_model,
        sellout_risk_warnings,
    ],
}

JOBS_BY_NAME = {
    job.__name__: job for topic_jobs in JOBS_BY_TOPIC.values() for job in topic_jobs
}
