"""Catalog of the reports available from the CLI, keyed by name."""

from firstcart.plans.analytics import experiment, spending, timing
from firstcart.plans.daily import rehearsals
from firstcart.plans.households import linking
from firstcart.plans.learning import forecast, response, segments
from firstcart.plans.messaging import sends
from firstcart.plans.monitoring import inputs, reconciliation, today
from firstcart.plans.offers import drafts, workbooks
from firstcart.plans.purchases import cards, screening, tracing
from firstcart.plans.stages import delivery, enrollment, selection, worksheets
from firstcart.plans.timeline import history, schedules
from firstcart.plans.upkeep import buyers, registry_import, trial_directory
from firstcart.streaming import matching, offers, purchases, reachability, signups

_REPORTS = (
    rehearsals.round_one,
    rehearsals.round_two,
    rehearsals.daily_run,
    rehearsals.round_one_first_run,
    rehearsals.round_one_restart,
    rehearsals.round_one_by_period,
    rehearsals.enroll_cohort,
    rehearsals.enroll_backfill,
    workbooks.scan_workbooks,
    workbooks.load_offer_workbooks,
    drafts.unpivot_offers,
    drafts.validate_offer_sheets,
    drafts.offer_history,
    drafts.offer_plan_impact,
    tracing.join_client_receipts,
    tracing.join_purchases,
    tracing.distinct_buyers,
    tracing.anti_join_buyers,
    tracing.audit_overlap,
    tracing.untraced_online_sales,
    cards.shared_cards,
    cards.heavy_cards,
    screening.buyer_screen,
    registry_import.import_registry_files,
    buyers.buyers_incremental,
    trial_directory.sync_trial_directory,
    today.distinct_offers,
    today.eligibility_funnel,
    today.exclusion_reasons,
    today.list_manifest,
    today.repeated_recipients,
    reconciliation.registry_status,
    reconciliation.enrollment_gaps,
    inputs.source_quality,
    inputs.load_lag_quantiles,
    history.campaign_replay,
    history.late_buyer_contacts,
    history.reach_estimate,
    schedules.send_forecast,
    schedules.next_offer,
    schedules.message_pressure,
    schedules.offer_attribution,
    schedules.audience_spans,
    sends.offer_response,
    sends.send_reconciliation,
    experiment.audience_balance,
    experiment.audience_conversion,
    experiment.audience_lift,
    experiment.campaign_effect,
    experiment.holdout_split,
    timing.cohort_conversion,
    timing.conversion_survival,
    timing.purchase_delay_quantiles,
    spending.audience_revenue,
    spending.store_only_profile,
    spending.active_customers_estimate,
    linking.identity_clusters,
    linking.buyer_distance,
    linking.round_one_by_household,
    response.purchase_propensity,
    response.offer_uplift,
    segments.non_buyer_segments,
    forecast.signup_forecast,
    signups.enroll_stream,
    signups.round_one_stream,
    signups.signup_counts_stream,
    purchases.buyers_stream,
    matching.purchase_match_stream,
    purchases.receipts_ingest_stream,
    offers.offers_stream,
    reachability.unreachable_ids_stream,
    selection.filter_recent_signups,
    selection.filter_signup_band,
    selection.filter_not_today,
    selection.select_day_one,
    selection.dedup_candidates,
    selection.window_cutoffs,
    selection.signup_date,
    selection.age_calendar_days,
    selection.age_elapsed_days,
    selection.audience_bucket,
    selection.step_exact,
    selection.step_half_rate,
    selection.step_period,
    selection.step_label,
    worksheets.slice_offer_block,
    worksheets.number_audiences,
    worksheets.promote_header,
    enrollment.scan_registry,
    enrollment.union_registry,
    enrollment.dedup_registry,
    enrollment.sink_registry,
    enrollment.semi_join_registry,
    delivery.lookup_offer,
    delivery.filter_has_offer,
    delivery.filter_audience,
    delivery.project_upload_layout,
    delivery.sink_audience_lists,
    delivery.sink_audience_detail,
    delivery.sink_full_refresh,
)

REPORTS = {report.__name__: report for report in _REPORTS}
