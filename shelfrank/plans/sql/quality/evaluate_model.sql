-- uses: compare_models
SELECT
    unnest([
        'AUC', 'Accuracy', 'Precision', 'Recall', 'F1 Score', 'Precision@5', 'Recall@5',
        'Precision@10', 'Recall@10', 'Precision@20', 'Recall@20', 'MAP'
    ]) AS metric,
    unnest([
        auc, accuracy, precision, recall, f1, precision_at_5, recall_at_5,
        precision_at_10, recall_at_10, precision_at_20, recall_at_20, mean_ap
    ]) AS value
FROM compare_models
WHERE model = 'ncf'
