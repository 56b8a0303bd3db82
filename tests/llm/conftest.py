from hypothesis import settings

# Disable deadlines: concurrent Spark work can slow an example down regardless of the code under test.
settings.register_profile("beside_spark", deadline=None)
settings.load_profile("beside_spark")
