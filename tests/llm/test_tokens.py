"""The remembering word tokenizer against the plain one."""

import random

from tokenizers import Tokenizer

from termlog.llm.tokens import WordTokenizer, tokenizer_path


def test_words_of_any_letters_have_the_plain_ids():
    """Made-up words of random letters and marks, such as the dotted capital I, which has two characters in lower case."""
    pick = random.Random(2)
    letters = [chr(c) for c in range(0x20, 0x2FFFF) if chr(c).isalpha() or 0x300 <= c < 0x370]
    words = ["".join(pick.choices(letters, k=pick.randrange(1, 6))) for _ in range(20_000)]
    texts = ["İstanbul, İ. ISTANBUL", "", None, *(" ".join(words[i:i + 20]) for i in range(0, len(words), 20))]
    plain = Tokenizer.from_file(tokenizer_path())
    ids, ends = WordTokenizer(tokenizer_path()).encode(texts)
    for i, text in enumerate(texts):
        assert ids[ends[i]:ends[i + 1]].tolist() == plain.encode(text or "", add_special_tokens=False).ids, text
