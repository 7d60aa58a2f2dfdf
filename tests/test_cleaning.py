import math

import pytest
from marketmill.sources.store import Store


def test_store_rejects_overwriting_input_table(spark, table, output):
    store = Store(spark, output)
    stored_df = store.write("numbers", table([(1,), (2,)], "n int"))
    with pytest.raises(ValueError, match="is an input"):
        store.write("numbers", stored_df.where("n > 1"))
    store.write("number", stored_df)
    assert store.write("number", stored_df).count() == 2
