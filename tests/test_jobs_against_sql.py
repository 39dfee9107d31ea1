"""Each job equals the DuckDB query stating its result over the same tables."""

import pytest

from tests.duckdb_check import assert_same
from wayfarer.plans import (
    analysts,
    arrivals,
    codes,
    deliveries,
    landed,
    loads,
    marts,
    places,
    records,
    streams,
    visas,
    visitors,
)

CASES = [
    (visas.visa_mix, visas.VISA_MIX_SQL),
    (visas.arrivals_with_visa, visas.ARRIVALS_WITH_VISA_SQL),
    (visas.fact_without_visa, visas.FACT_WITHOUT_VISA_SQL),
    (visas.visa_without_fact, visas.VISA_WITHOUT_FACT_SQL),
    (visas.visa_mix_by_country, visas.VISA_MIX_BY_COUNTRY_SQL),
    (visas.visa_expiry_profile, visas.VISA_EXPIRY_PROFILE_SQL),
    (arrivals.age_gender_profile, arrivals.AGE_GENDER_PROFILE_SQL),
    (arrivals.arrivals_rollup, arrivals.ARRIVALS_ROLLUP_SQL),
    (arrivals.daily_port_arrivals, arrivals.DAILY_PORT_ARRIVALS_SQL),
    (arrivals.gender_mix_by_country, arrivals.GENDER_MIX_BY_COUNTRY_SQL),
    (arrivals.country_yoy_growth, arrivals.COUNTRY_YOY_GROWTH_SQL),
    (arrivals.port_month_trend, arrivals.PORT_MONTH_TREND_SQL),
    (arrivals.top_countries_per_port, arrivals.TOP_COUNTRIES_PER_PORT_SQL),
    (codes.parse_code_labels, codes.PARSE_CODE_LABELS_SQL),
    (codes.resolve_ports, codes.RESOLVE_PORTS_SQL),
    (codes.decode_arrivals, codes.DECODE_ARRIVALS_SQL),
    (codes.code_status_summary, codes.CODE_STATUS_SUMMARY_SQL),
    (codes.normalize_states, codes.NORMALIZE_STATES_SQL),
    (codes.top_states, codes.TOP_STATES_SQL),
    (codes.top_cities, codes.TOP_CITIES_SQL),
    (codes.travel_mode_mix, codes.TRAVEL_MODE_MIX_SQL),
    (codes.monthly_arrivals_by_country, codes.MONTHLY_ARRIVALS_BY_COUNTRY_SQL),
    (codes.top_cities_per_country, codes.TOP_CITIES_PER_COUNTRY_SQL),
    (places.city_climate_normals, places.CITY_CLIMATE_NORMALS_SQL),
    (places.city_demographic_profile, places.CITY_DEMOGRAPHIC_PROFILE_SQL),
    (places.arrivals_with_climate, places.ARRIVALS_WITH_CLIMATE_SQL),
    (places.arrivals_with_demographics, places.ARRIVALS_WITH_DEMOGRAPHICS_SQL),
    (places.temperature_correlation, places.TEMPERATURE_CORRELATION_SQL),
    (places.demographic_correlation, places.DEMOGRAPHIC_CORRELATION_SQL),
    (places.arrivals_by_temperature_band, places.ARRIVALS_BY_TEMPERATURE_BAND_SQL),
    (places.arrivals_by_population_band, places.ARRIVALS_BY_POPULATION_BAND_SQL),
    (places.arrivals_per_capita, places.ARRIVALS_PER_CAPITA_SQL),
    (places.foreign_born_share_rank, places.FOREIGN_BORN_SHARE_RANK_SQL),
    (places.temperature_anomaly, places.TEMPERATURE_ANOMALY_SQL),
    (places.decade_warming_trend, places.DECADE_WARMING_TREND_SQL),
    (places.unmatched_port_cities, places.UNMATCHED_PORT_CITIES_SQL),
    (places.suggest_city_matches, places.SUGGEST_CITY_MATCHES_SQL),
    (places.port_city_dimension, places.PORT_CITY_DIMENSION_SQL),
    (places.port_city_seasonality, places.PORT_CITY_SEASONALITY_SQL),
    (arrivals.rolling_port_arrivals, arrivals.ROLLING_PORT_ARRIVALS_SQL),
    (records.airline_port_mix, records.AIRLINE_PORT_MIX_SQL),
    (records.busiest_flights, records.BUSIEST_FLIGHTS_SQL),
    (records.arrival_dates_decoded, records.ARRIVAL_DATES_DECODED_SQL),
    (records.conflicting_arrival_versions, records.CONFLICTING_ARRIVAL_VERSIONS_SQL),
    (records.duplicate_raw_rows, records.DUPLICATE_RAW_ROWS_SQL),
    (records.late_arrival_reports, records.LATE_ARRIVAL_REPORTS_SQL),
    (records.null_profile_arrivals, records.NULL_PROFILE_ARRIVALS_SQL),
    (records.overstay_candidates, records.OVERSTAY_CANDIDATES_SQL),
    (records.overstay_rate_by_visa, records.OVERSTAY_RATE_BY_VISA_SQL),
    (records.repeat_travellers, records.REPEAT_TRAVELLERS_SQL),
    (records.stay_length_profile, records.STAY_LENGTH_PROFILE_SQL),
    (marts.destination_month_mart, marts.DESTINATION_MONTH_MART_SQL),
    (analysts.use_case_reports, analysts.USE_CASE_REPORTS_SQL),
    (deliveries.landing_reconciliation, deliveries.LANDING_RECONCILIATION_SQL),
    (deliveries.landing_key_drift, deliveries.LANDING_KEY_DRIFT_SQL),
    (deliveries.month_completeness, deliveries.MONTH_COMPLETENESS_SQL),
    (visitors.visitors_present_daily, visitors.VISITORS_PRESENT_DAILY_SQL),
    (landed.refresh_from_landing, landed.REFRESH_FROM_LANDING_SQL),
    (loads.land_arrivals, loads.LAND_ARRIVALS_SQL),
    (loads.land_temperatures, loads.LAND_TEMPERATURES_SQL),
    (loads.land_demographics, loads.LAND_DEMOGRAPHICS_SQL),
    (loads.build_immigration_fact, loads.BUILD_IMMIGRATION_FACT_SQL),
    (loads.build_visa_details, loads.BUILD_VISA_DETAILS_SQL),
    (loads.build_temperature_dim, loads.BUILD_TEMPERATURE_DIM_SQL),
    (loads.build_demographics_dim, loads.BUILD_DEMOGRAPHICS_DIM_SQL),
    (loads.primary_key_audit, loads.PRIMARY_KEY_AUDIT_SQL),
    (loads.refresh_warehouse, loads.REFRESH_WAREHOUSE_SQL),
    (loads.refresh_month_partition, loads.REFRESH_MONTH_PARTITION_SQL),
    (loads.stage_arrivals_json, loads.STAGE_ARRIVALS_JSON_SQL),
    (loads.stage_monthly_slice, loads.STAGE_MONTHLY_SLICE_SQL),
    (loads.quarantine_bad_lines, loads.QUARANTINE_BAD_LINES_SQL),
    (loads.append_visa_batch, loads.APPEND_VISA_BATCH_SQL),
    (loads.stage_arrivals_json_ignore_case, loads.STAGE_ARRIVALS_JSON_IGNORE_CASE_SQL),
    (streams.stream_arrivals_fact, streams.STREAM_ARRIVALS_FACT_SQL),
    (streams.stream_visa_details, streams.STREAM_VISA_DETAILS_SQL),
    (streams.maintain_arrival_summary, streams.MAINTAIN_ARRIVAL_SUMMARY_SQL),
    (streams.upsert_landed_arrivals, streams.UPSERT_LANDED_ARRIVALS_SQL),
    (streams.stream_daily_port_counts, streams.STREAM_DAILY_PORT_COUNTS_SQL),
    (streams.stream_landing_volume, streams.STREAM_LANDING_VOLUME_SQL),
    (streams.stream_late_files, streams.STREAM_LATE_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, root, job, sql):
    assert_same(job(spark, root), sql, root)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_same(job(spark, odd_root), sql, odd_root)
