SELECT application_id, is_default, feature, x::DOUBLE AS x
FROM {feature_table_build}
UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (application_id, is_default))))
