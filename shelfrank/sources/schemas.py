"""Schema definitions for all input tables."""

REVIEWS = (
    "row_no bigint, reviewer_id string, asin string, overall double, review_text string, summary string, "
    "helpful string, helpful_yes int, total_vote int, day_diff int, unix_review_time bigint"
)
REVIEW_FILES = "file_id bigint, csv_text string"
INTERACTIONS = (
    "message_id bigint, received_at timestamp, user_id bigint, item_id bigint, interaction_type string, "
    "rating double, client_time string"
)
REC_REQUESTS = "request_id bigint, received_at timestamp, user_id bigint, num_recommendations int, rec_method string"
COMPARISON_LISTS = "list_id bigint, asins array<string>"

_EMBEDDING_FIELDS = (
    "mf_bias float, mf_vec array<float>, ncf_gmf_vec array<float>, ncf_mlp_vec array<float>, "
    "deepfm_bias float, deepfm_vec array<float>"
)
USER_EMBEDDINGS = f"user_id bigint, reviewer_id string, {_EMBEDDING_FIELDS}"
ITEM_EMBEDDINGS = f"item_id bigint, asin string, {_EMBEDDING_FIELDS}"
MODEL_LAYERS = (
    "layer_name string, n_out int, n_in int, weights array<float>, bias array<float>, batch_norm "
    "struct<gamma: array<float>, beta: array<float>, running_mean: array<float>, running_var: array<float>>"
)
# Fine-tuning weight updates are small enough to be lost in single precision.
MODEL_LAYERS_DOUBLE = MODEL_LAYERS.replace("float", "double")

SENTIMENT_LEXICON = "word string, polarity double, subjectivity double, valence double, multiplier double"
STOP_WORDS_SCHEMA = "word string"
# This table is optional.
SENTIMENT_IDIOMS_SCHEMA = "phrase string, valence double"

TABLE_SCHEMAS = {
    "reviews": REVIEWS,
    "review_files": REVIEW_FILES,
    "interactions": INTERACTIONS,
    "rec_requests": REC_REQUESTS,
    "comparison_lists": COMPARISON_LISTS,
    "user_embeddings": USER_EMBEDDINGS,
    "item_embeddings": ITEM_EMBEDDINGS,
    "model_layers": MODEL_LAYERS,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "stop_words": STOP_WORDS_SCHEMA,
}
