from tests.conftest import sf0001, spark
