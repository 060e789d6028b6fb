-- One row per output of each layer.
SELECT layer_name, unit, weights[(unit - 1) * n_in + 1 : unit * n_in]::DOUBLE[] AS w, bias[unit]::DOUBLE AS b,
    batch_norm.gamma[unit]::DOUBLE AS gamma, batch_norm.beta[unit]::DOUBLE AS beta,
    batch_norm.running_mean[unit]::DOUBLE AS mean, batch_norm.running_var[unit]::DOUBLE AS variance
FROM (SELECT *, unnest(generate_series(1, n_out)) AS unit FROM model_layers)
