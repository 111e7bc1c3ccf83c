"""SQL fragments shared by the reference SQL of the jobs (DuckDB dialect)."""

# ASCII white space for RE2: space, tab, LF, VT, FF, CR.
WS = r"[ \t\n\x0B\f\r]+"


def tokens_sql(text: str) -> str:
    """A list of the tokens of ``text`` under the split rule."""
    stripped = f"regexp_replace({text}, '{WS}$', '')"
    return (f"(CASE WHEN {text} = '' THEN [''] "
            f"WHEN {stripped} = '' THEN []::VARCHAR[] "
            f"ELSE regexp_split_to_array({stripped}, '{WS}') END)")


# One row per msg_id of sentence_stream: its earliest delivery, then smallest sentence.
FIRST_SENTENCES = """first_sentences AS (
  SELECT * FROM sentence_stream
  QUALIFY row_number() OVER (PARTITION BY msg_id
          ORDER BY emitted_at, sentence NULLS LAST, batch_id, source_task) = 1)"""

BLOCKED_SQL = "('fuck', 'cnm', 'sb')"
