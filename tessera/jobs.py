"""Every job by name, for command-line runs and tests."""

from __future__ import annotations

from tessera.plans import calendar, catalogue, changes, diet, publishing, sites, traffic, weather
from tessera.streaming import forecast_feed, request_log

JOBS = {
    "catalogue_clean": catalogue.catalogue_clean,
    "catalogue_core_columns": catalogue.catalogue_core_columns,
    "catalogue_null_profile": catalogue.catalogue_null_profile,
    "catalogue_london_after_1866": catalogue.catalogue_london_after_1866,
    "catalogue_place_counts": catalogue.catalogue_place_counts,
    "catalogue_with_country": catalogue.catalogue_with_country,
    "catalogue_country_counts": catalogue.catalogue_country_counts,
    "traffic_direction_flags": traffic.traffic_direction_flags,
    "port_direction_counts": traffic.port_direction_counts,
    "country_monthly_averages": traffic.country_monthly_averages,
    "top_destination_countries": traffic.top_destination_countries,
    "destination_pairs_approx": traffic.destination_pairs_approx,
    "seat_route_endpoints": traffic.seat_route_endpoints,
    "airline_route_year_counts": traffic.airline_route_year_counts,
    "route_month_mean_seats": traffic.route_month_mean_seats,
    "region_seat_utilisation_monthly": traffic.region_seat_utilisation_monthly,
    "region_seat_utilisation": traffic.region_seat_utilisation,
    "calendar_request_validation": calendar.calendar_request_validation,
    "request_stored_conflicts": calendar.request_stored_conflicts,
    "calendar_conflict_pairs": calendar.calendar_conflict_pairs,
    "calendar_event_lookup": calendar.calendar_event_lookup,
    "calendar_page": calendar.calendar_page,
    "calendar_sorted": calendar.calendar_sorted,
    "calendar_daily_counts": calendar.calendar_daily_counts,
    "calendar_statistics": calendar.calendar_statistics,
    "calendar_statistics_documents": calendar.calendar_statistics_documents,
    "event_calendar_context": calendar.event_calendar_context,
    "event_neighbours": calendar.event_neighbours,
    "event_suburb_points": calendar.event_suburb_points,
    "suburb_points": weather.suburb_points,
    "suburb_outer_rings": weather.suburb_outer_rings,
    "forecast_steps": weather.forecast_steps,
    "forecast_days": weather.forecast_days,
    "event_weather": weather.event_weather,
    "event_details": weather.event_details,
    "town_weather_table": weather.town_weather_table,
    "calendar_admit_inserts": changes.calendar_admit_inserts,
    "calendar_patch_events": changes.calendar_patch_events,
    "calendar_delete_events": changes.calendar_delete_events,
    "calendar_batch_changes": changes.calendar_batch_changes,
    "atm_ordinal_encoding": sites.atm_ordinal_encoding,
    "atm_feature_dominance": sites.atm_feature_dominance,
    "atm_revenue_prediction": sites.atm_revenue_prediction,
    "atm_revenue_metrics": sites.atm_revenue_metrics,
    "atm_revenue_importance": sites.atm_revenue_importance,
    "atm_chi2_scores": sites.atm_chi2_scores,
    "atm_rating_neighbours": sites.atm_rating_neighbours,
    "atm_rating_prediction": sites.atm_rating_prediction,
    "atm_rating_confusion": sites.atm_rating_confusion,
    "atm_rating_metrics": sites.atm_rating_metrics,
    "atm_revenue_trend": sites.atm_revenue_trend,
    "atm_rating_by_shops": sites.atm_rating_by_shops,
    "diet_feature_matrix": diet.diet_feature_matrix,
    "diet_weight_regression": diet.diet_weight_regression,
    "calendar_free_time": calendar.calendar_free_time,
    "airline_route_decline": traffic.airline_route_decline,
    "atm_rating_tuning": sites.atm_rating_tuning,
    "atm_training_shuffle": sites.atm_training_shuffle,
    "calendar_snapshot_history": changes.calendar_snapshot_history,
    "event_documents": publishing.event_documents,
    "calendar_listing": publishing.calendar_listing,
    "traffic_seat_reconciliation": traffic.traffic_seat_reconciliation,
    "route_passenger_forecast": traffic.route_passenger_forecast,
    "forecast_reliability": weather.forecast_reliability,
    "request_log_stream": request_log.request_log_stream,
    "forecast_feed_latest": forecast_feed.forecast_feed_latest,
}
