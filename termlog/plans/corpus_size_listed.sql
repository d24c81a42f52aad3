SELECT corpus, count(*)::BIGINT AS n_entries FROM corpus_entries GROUP BY corpus
