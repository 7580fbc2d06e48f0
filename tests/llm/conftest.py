from hypothesis import settings

# Disable the deadline because an example can stall while Spark jobs saturate the CPU.
settings.register_profile("patient", deadline=None)
settings.load_profile("patient")
