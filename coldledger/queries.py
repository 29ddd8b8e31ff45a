"""Registry of queries by name. Each takes a session and a data folder, and returns a DataFrame."""

from coldledger.learning import (
    catalog_drafts,
    classifiers,
    forecast,
    piece_prices,
    segments,
)
from coldledger.plans import (
    arrivals,
    catalog_upkeep,
    exploration,
    firms,
    hand_labels,
    ingest,
    maintenance,
    market,
    prices,
    quality,
    routes,
    runs,
    spares_trials,
    stages,
)
from coldledger.streaming import replay

_ALL_QUERIES = (
    runs.update_import_history,
    runs.bootstrap_import_history,
    runs.catch_up_deliveries,
    runs.load_new_batch,
    runs.check_batch_drift,
    runs.explain_drift_by_importer,
    runs.join_period_stats,
    runs.publish_history,
    runs.replay_last_month,
    runs.resume_stopped_update,
    runs.backfill_late_lines,
    runs.rebuild_history_by_tokens,
    ingest.ingest_workbooks,
    ingest.audit_workbooks,
    ingest.translate_headers,
    ingest.load_model_catalog,
    ingest.load_supplier_aliases,
    ingest.fill_daily_rates,
    maintenance.migrate_history_csv,
    maintenance.take_over_history,
    maintenance.write_monthly_reports,
    maintenance.relabel_history,
    maintenance.restate_history_euros,
    maintenance.purge_history_spares,
    stages.screen_declarations,
    stages.convert_to_euros,
    stages.classify_competitors,
    stages.prepare_descriptions,
    stages.exclude_spares,
    stages.match_models,
    stages.match_models_by_token,
    stages.consolidate_types,
    stages.weight_quantity_medians,
    stages.enrich_declarations,
    stages.stage_row_counts,
    exploration.profile_columns,
    exploration.unit_quantity_stats,
    exploration.quantity_density,
    exploration.nonpositive_quantities,
    exploration.major_exporter_share,
    exploration.unidentified_by_tariff,
    exploration.sort_lines_by_date,
    quality.assess_label_quality,
    quality.label_shares,
    quality.unexpected_types,
    quality.distrusted_types,
    quality.watched_model_repeats,
    quality.descriptions_without_codes,
    quality.model_before_after,
    quality.first_shipments,
    quality.history_extent,
    quality.profile_history,
    quality.history_daily_totals,
    quality.drift_baseline,
    quality.drift_backtest,
    catalog_upkeep.catalog_families,
    catalog_upkeep.compare_matchers,
    catalog_upkeep.catalog_rule_usage,
    catalog_upkeep.spares_rule_impact,
    spares_trials.trial_spares_patterns,
    catalog_upkeep.description_tokens,
    catalog_upkeep.fuzzy_lexicon_words,
    catalog_upkeep.pick_catalog_additions,
    catalog_upkeep.similar_known_descriptions,
    firms.doubtful_exporter_matches,
    firms.supplier_sheet_coverage,
    firms.suggest_misspelt_competitors,
    firms.approx_top_unknown_exporters,
    firms.cluster_exporter_spellings,
    firms.resolve_importers,
    arrivals.repeated_lines_by_file,
    arrivals.delivery_completeness,
    hand_labels.draw_review_sample,
    hand_labels.reconcile_reviewed_lines,
    market.monthly_competitor_value,
    market.monthly_type_value,
    market.currency_effect,
    market.market_share_trend,
    market.market_subtotals,
    market.top_importers,
    market.importer_supplier_switches,
    market.price_volume_bridge,
    market.origin_concentration,
    market.approx_importer_reach,
    routes.import_routes_and_taxes,
    prices.unit_price_outliers,
    prices.clipped_reference_prices,
    prices.approx_price_quantiles,
    replay.stream_workbook_arrivals,
    replay.stream_label_lines,
    replay.stream_daily_totals,
    replay.stream_distinct_lines,
    replay.stream_high_water_mark,
    replay.stream_drift_alerts,
    replay.stream_new_buyers,
    classifiers.learn_compressor_type,
    classifiers.learn_spares_flag,
    classifiers.learn_maker_behind_trader,
    piece_prices.learn_pieces_from_value,
    forecast.forecast_monthly_imports,
    segments.segment_importers,
    catalog_drafts.draft_catalog_rules,
)

QUERIES = {query.__name__: query for query in _ALL_QUERIES}
