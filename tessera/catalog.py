"""Name -> report job, for the command line and the test suite."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.jobs import billing, credit, delivery, experiments, games, listings, market, product, social, streams

Job = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Job] = {
    "monthly_usage": billing.monthly_usage,
    "monthly_bill": billing.monthly_bill,
    "churn_share": billing.churn_share,
    "plan_usage_stats": billing.plan_usage_stats,
    "revenue_tests": billing.revenue_tests,
    "overage_share": billing.overage_share,
    "revenue_by_city_plan": billing.revenue_by_city_plan,
    "call_duration_histogram": billing.call_duration_histogram,
    "plan_revenue_histogram": billing.plan_revenue_histogram,
    "active_lines_approx": billing.active_lines_approx,
    "session_size_quantiles": billing.session_size_quantiles,
    "top_bills": billing.top_bills,
    "usage_validation": billing.usage_validation,
    "clean_borrowers": credit.clean_borrowers,
    "default_rates": credit.default_rates,
    "borrower_duplicates": credit.borrower_duplicates,
    "purpose_frequencies": credit.purpose_frequencies,
    "borrower_null_counts": credit.borrower_null_counts,
    "clean_games": games.clean_games,
    "releases_per_year": games.releases_per_year,
    "platform_trends": games.platform_trends,
    "platform_lifespan": games.platform_lifespan,
    "review_effect": games.review_effect,
    "sales_distribution": games.sales_distribution,
    "regional_profile": games.regional_profile,
    "rating_sales": games.rating_sales,
    "score_tests": games.score_tests,
    "games_null_impact": games.games_null_impact,
    "games_null_share": games.games_null_share,
    "platform_year_pivot": games.platform_year_pivot,
    "clean_listings": listings.clean_listings,
    "listing_rule_attrition": listings.listing_rule_attrition,
    "listing_features": listings.listing_features,
    "time_to_sell": listings.time_to_sell,
    "price_drivers": listings.price_drivers,
    "price_by_calendar": listings.price_by_calendar,
    "locality_ranking": listings.locality_ranking,
    "distance_curve": listings.distance_curve,
    "locality_names": listings.locality_names,
    "listing_quantiles": listings.listing_quantiles,
    "price_box_stats": listings.price_box_stats,
    "listing_pair_density": listings.listing_pair_density,
    "listing_corr_matrix": listings.listing_corr_matrix,
    "locality_mean_correlation": listings.locality_mean_correlation,
    "listing_profile": listings.listing_profile,
    "experiment_overview": experiments.experiment_overview,
    "experiment_cumulative": experiments.experiment_cumulative,
    "cumulative_lift": experiments.cumulative_lift,
    "anomalous_users": experiments.anomalous_users,
    "experiment_report": experiments.experiment_report,
    "sample_adequacy": experiments.sample_adequacy,
    "arm_contamination": experiments.arm_contamination,
    "experiment_date_check": experiments.experiment_date_check,
    "delivery_ingest": delivery.delivery_ingest,
    "order_versions_upsert": delivery.order_versions_upsert,
    "net_sales": delivery.net_sales,
    "courier_payouts": delivery.courier_payouts,
    "courier_payout_tiers": delivery.courier_payout_tiers,
    "repeated_releases": games.repeated_releases,
    "acquisition_cost": market.acquisition_cost,
    "market_structure": market.market_structure,
    "restaurant_history": delivery.restaurant_history,
    "top_dishes": delivery.top_dishes,
    "delivery_quality_checks": delivery.delivery_quality_checks,
    "normalize_orders": delivery.normalize_orders,
    "vault_load": delivery.vault_load,
    "loyalty_comparison": delivery.loyalty_comparison,
    "active_users": product.active_users,
    "cohort_retention": product.cohort_retention,
    "cohort_ltv": product.cohort_ltv,
    "funnel": product.funnel,
    "daily_users_approx": product.daily_users_approx,
    "audience_reach": product.audience_reach,
    "stream_delivery_load": streams.stream_delivery_load,
    "stream_currency_metrics": streams.stream_currency_metrics,
    "geo_activity": social.geo_activity,
    "user_places": social.user_places,
    "nearby_contacts": social.nearby_contacts,
    "first_action_conversion": social.first_action_conversion,
    "marketing_payback": market.marketing_payback,
    "returning_customers": market.returning_customers,
    "stream_promotions": streams.stream_promotions,
    "best_tariff": billing.best_tariff,
    "sales_restatement": delivery.sales_restatement,
    "listing_price_check": listings.listing_price_check,
    "social_lake": social.social_lake,
    "stream_late_orders": streams.stream_late_orders,
}
