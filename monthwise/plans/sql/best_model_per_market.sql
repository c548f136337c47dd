SELECT market_id, target_name, len(ranked) AS n_models,
       ranked[1].model_name AS best_model, ranked[1].mse AS best_mse,
       ranked[2].model_name AS runner_up_model, ranked[2].mse AS runner_up_mse
FROM (
    SELECT market_id, target_name,
           list(struct_pack(model_name, mse) ORDER BY printf('%.8e', mse)::DOUBLE, model_name) AS ranked
    FROM {report_overview} WHERE mse IS NOT NULL GROUP BY ALL
)
