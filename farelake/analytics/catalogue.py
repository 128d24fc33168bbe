"""Registry of the analyses that run on the stored layers, keyed by name.

Parameter names declare each analysis's inputs: ``trips`` for raw trips, ``silver`` for cleaned
trips and ``zones`` for the zone lookup table.
"""

from farelake.analytics import (
    audits,
    demand,
    estimates,
    fares,
    fleet,
    network,
    rebalancing,
    revenue,
)
from farelake.models import clustering, forecast, suspicion, tariff
from farelake.operators.marts import MARTS

_ANALYSIS_FUNCTIONS = (
    audits.quality_funnel,
    audits.vendor_quality_scorecard,
    audits.profile_trip_columns,
    audits.unmatched_codes,
    audits.repeated_trips,
    audits.file_date_audit,
    audits.late_arrival_profile,
    revenue.route_performance,
    revenue.best_zones_per_slot,
    revenue.best_shift_per_zone,
    revenue.revenue_cube,
    revenue.revenue_concentration,
    revenue.receipts_by_service_zone,
    revenue.monthly_zone_growth,
    revenue.revenue_change_by_cause,
    revenue.year_over_year_by_borough,
    revenue.net_revenue_after_reversals,
    fares.payment_shares_by_zone,
    fares.card_tip_rates,
    fares.fare_by_distance_band,
    fares.earnings_per_minute,
    fares.fare_percentiles_by_zone,
    fares.zone_hour_fare_margins,
    fares.fare_outliers_by_route,
    demand.weekday_hour_demand,
    demand.daily_demand_trend,
    demand.unusual_demand_days,
    fleet.zone_net_flow,
    fleet.peak_concurrent_trips,
    fleet.wait_for_next_pickup,
    fleet.poolable_trips,
    estimates.approx_fare_quantiles,
    estimates.approx_heavy_routes,
    network.zone_flow_rank,
    network.zone_earning_value,
    network.fastest_zone_paths,
    network.zone_catchments,
    rebalancing.rebalance_empty_cabs,
    tariff.fit_meter_tariff,
    forecast.forecast_zone_demand,
    clustering.cluster_zones_by_hour_profile,
    suspicion.score_suspicious_trips,
)

ANALYSES = {
    **{mart.name: mart.report for mart in MARTS},
    **{analysis.__name__: analysis for analysis in _ANALYSIS_FUNCTIONS},
}
